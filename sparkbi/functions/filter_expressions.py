"""Parse saved-query filter expressions into terms and evaluate them against a column.

An expression is a comma-separated list of terms. A value passes if it matches any positive term (or there are none)
and matches no negated term. ``NULL`` is a valid term for every type.

=======  ==============================================================================  ===========
Type     Terms                                                                           Negation
=======  ==============================================================================  ===========
text     ``FOO``, ``FOO%``, ``%FOO%``, ``EMPTY``; ``^`` escapes the next character       ``-FOO``
number   ``5``, ``>5``, ``>=5 AND <10``, ``<0 OR >9``, ``5 to 10``, ``[5, 10)``          ``NOT 5``
time     ``2022-09``, ``today``, ``last week``, ``7 days``, ``3 days ago``,              ``NOT today``
         ``before X``, ``after X``, ``X to Y``, ``X for 2 weeks``
=======  ==============================================================================  ===========
"""

import calendar
import math
import re
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DatetimeType,
    IntegralType,
    NumericType,
    StringType,
)

# A term matches null, a LIKE pattern, or the half-open range [low, high).
TERM_TYPE = """struct<
    negated: boolean, is_null: boolean, pattern: string,
    real: struct<low: double, high: double>, whole: struct<low: bigint, high: bigint>
>"""

_NULL_TERM = {"is_null": True}
_EPOCH = datetime(1970, 1, 1)

_NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
_BRACKET_OPERATORS = {"[": ">=", "(": ">", "]": "<=", ")": "<"}

_UNIT_PATTERN = r"(minute|hour|day|week|month|quarter|year)s?"
_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}
_DAY_OFFSETS = {"yesterday": -1, "today": 0, "tomorrow": 1}
_PERIOD_OFFSETS = {"last": -1, "this": 0, "next": 1}
_TIME_FORMATS = {
    "%Y": "year",
    "%Y-%m": "month",
    "%Y-%m-%d": "day",
    "%Y-%m-%d %H": "hour",
    "%Y-%m-%d %H:%M": "minute",
}


class FilterSyntaxError(ValueError):
    """Raised when a filter expression is invalid for the column's data type."""


def parse_terms(data_type: DataType, expression: str, now: datetime) -> list[dict]:
    """Parse ``expression`` into terms with the ``TERM_TYPE`` schema, resolving relative times against ``now``."""
    if isinstance(data_type, StringType):
        terms = [
            _parse_text_term(term.strip(" "))
            for term in re.findall(r"(?s)((?:\^.|[^,])*),", expression + ",")
        ]
    elif isinstance(data_type, NumericType):
        is_integral = isinstance(data_type, IntegralType)
        terms = [
            (negated, _parse_number_term(term, is_integral))
            for negated, term in _split_terms(expression)
        ]
    elif isinstance(data_type, DatetimeType):
        terms = [
            (negated, [_parse_time_term(term, now)])
            for negated, term in _split_terms(expression)
        ]
    else:
        raise FilterSyntaxError(
            f"Columns of type {data_type.simpleString()} can't be filtered"
        )
    return [
        {"negated": negated, **predicate}
        for negated, predicates in terms
        for predicate in predicates
    ]


def to_comparable(column: Column, data_type: DataType) -> tuple[str, Column]:
    """Return the comparison kind (``text``, ``real`` or ``whole``) and the cast column; times become microseconds."""
    if isinstance(data_type, StringType):
        return "text", column
    if isinstance(data_type, DatetimeType):
        epoch = F.lit(str(_EPOCH)).cast("timestamp_ntz")
        microsecond = F.expr("INTERVAL '0.000001' SECOND")
        return "whole", F.call_function(
            "div", column.cast("timestamp_ntz") - epoch, microsecond
        )
    return (
        ("whole", column.cast("bigint"))
        if isinstance(data_type, IntegralType)
        else ("real", column.cast("double"))
    )


def matches_terms(value: Column, terms: Column) -> Column:
    """Return whether ``value`` satisfies the filter terms. The result is never null.

    At most one of the value's ``text``, ``real`` and ``whole`` fields may be non-null.
    """

    def is_in_range(term: Column, kind: str) -> Column:
        is_outside = (value[kind] < term[kind].low) | (value[kind] >= term[kind].high)
        return (
            term[kind].isNotNull()
            & value[kind].isNotNull()
            & ~is_outside.eqNullSafe(True)
        )

    def matches(term: Column) -> Column:
        is_null = value.text.isNull() & value.real.isNull() & value.whole.isNull()
        is_match = (
            F.like(value.text, term.pattern)
            | is_in_range(term, "real")
            | is_in_range(term, "whole")
        )
        return (is_match | (term.is_null & is_null)).eqNullSafe(True)

    included = F.forall(terms, lambda term: term.negated) | F.exists(
        terms, lambda term: ~term.negated & matches(term)
    )
    return included & ~F.exists(terms, lambda term: term.negated & matches(term))


def parse_time_range(
    term: str, now: datetime
) -> tuple[datetime | None, datetime | None]:
    """Parse a lowercase time term into its start and exclusive end, using None for an unbounded side."""
    if match := re.fullmatch(r"(before|after) (.+)", term):
        start = _parse_period(match[2], now)[0]
        return (None, start) if match[1] == "before" else (start, None)
    if match := re.fullmatch(r"(.+) to (.+)", term):
        return _parse_period(match[1], now)[0], _parse_period(match[2], now)[0]
    if match := re.fullmatch(rf"(.+) for ([0-9]+) {_UNIT_PATTERN}", term):
        start = _parse_period(match[1], now)[0]
        return start, _step(start, match[3], int(match[2]))
    return _parse_period(term, now)


def _parse_text_term(term: str) -> tuple[bool, list[dict]]:
    negated = term.startswith("-")
    term = term.removeprefix("-")
    if term == "NULL":
        return negated, [_NULL_TERM]
    if term == "EMPTY":
        return negated, [_NULL_TERM, {"pattern": ""}]
    tokens = re.findall(r"(?s)\^.|.", term)
    pattern = "".join(
        "%" if token == "%" else re.sub(r"[%_\\]", r"\\\g<0>", token[-1])
        for token in tokens
    )
    return negated, [{"pattern": pattern}]


def _split_terms(expression: str) -> list[tuple[bool, str]]:
    """Split into lowercase ``(negated, term)`` pairs. Negating only the first term negates the whole list."""
    terms = re.findall(
        r" ?([\[(][^\])]*[\])]|[^,]*?) ?,", " ".join(expression.lower().split()) + ","
    )
    parts = [re.fullmatch(r"(not |!=|<>)? ?(.*)", term).groups() for term in terms]
    negations = [prefix is not None for prefix, _ in parts]
    negate_all = negations[0] and not any(negations[1:])
    return [
        (negated or negate_all, term) for negated, (_, term) in zip(negations, parts)
    ]


def _parse_number_term(term: str, is_integral: bool) -> list[dict]:
    """Parse a numeric term into one predicate per ``or`` operand, intersecting ranges joined by ``and``."""
    predicates = []
    for clause in term.split(" or "):
        if clause == "null":
            predicates.append(_NULL_TERM)
            continue
        bounds = [
            bound
            for part in clause.split(" and ")
            for bound in _parse_comparisons(part)
        ]
        low = max(
            (
                _lower_bound(number, op == ">", is_integral)
                for op, number in bounds
                if op[0] != "<"
            ),
            default=None,
        )
        high = min(
            (
                _lower_bound(number, op != "<", is_integral)
                for op, number in bounds
                if op[0] != ">"
            ),
            default=None,
        )
        predicates.append(
            {"whole" if is_integral else "real": {"low": low, "high": high}}
        )
    return predicates


def _parse_comparisons(term: str) -> list[tuple[str, Decimal]]:
    if match := re.fullmatch(rf"(<=|>=|<|>|=)? ?({_NUMBER_PATTERN})", term):
        bounds = [(match[1] or "=", match[2])]
    elif match := re.fullmatch(
        rf"({_NUMBER_PATTERN})? ?to ?({_NUMBER_PATTERN})?", term
    ):
        bounds = [(">=", match[1]), ("<=", match[2])]
    elif match := re.fullmatch(
        rf"([\[(]) ?(?:({_NUMBER_PATTERN})|-inf)? ?, ?(?:({_NUMBER_PATTERN})|inf)? ?([\])])",
        term,
    ):
        bounds = [
            (_BRACKET_OPERATORS[match[1]], match[2]),
            (_BRACKET_OPERATORS[match[4]], match[3]),
        ]
    else:
        raise FilterSyntaxError(f"{term!r} is no number filter")
    return [(op, Decimal(number)) for op, number in bounds if number]


def _lower_bound(number: Decimal, exclusive: bool, is_integral: bool) -> int | float:
    """Return the smallest representable value that is at least ``number``, or strictly greater if ``exclusive``."""
    if not is_integral:
        return math.nextafter(float(number), math.inf) if exclusive else float(number)
    bound = math.floor(number) + 1 if exclusive else math.ceil(number)
    if not -(2**63) <= bound < 2**63:
        raise FilterSyntaxError(f"{number} is outside the range of the column")
    return bound


def _parse_time_term(term: str, now: datetime) -> dict:
    if term == "null":
        return _NULL_TERM
    try:
        low, high = (
            bound and (bound - _EPOCH) // timedelta.resolution
            for bound in parse_time_range(term, now)
        )
    except (ValueError, OverflowError) as error:
        raise FilterSyntaxError(f"{term!r} is no time filter") from error
    return {"whole": {"low": low, "high": high}}


def _parse_period(term: str, now: datetime) -> tuple[datetime, datetime]:
    """Parse a term into a half-open time range aligned to calendar unit boundaries."""

    def build_range(
        unit: str, offset: int, length: int = 1, anchor: datetime = now
    ) -> tuple[datetime, datetime]:
        start = _step(_truncate_datetime(anchor, unit), unit, offset)
        return start, _step(start, unit, length)

    if term in _DAY_OFFSETS:
        return build_range("day", _DAY_OFFSETS[term])
    if match := re.fullmatch(rf"(last|this|next) {_UNIT_PATTERN}", term):
        return build_range(match[2], _PERIOD_OFFSETS[match[1]])
    if match := re.fullmatch(rf"([0-9]+) {_UNIT_PATTERN} (ago|from now)", term):
        return build_range(match[2], int(match[1]) * (-1 if match[3] == "ago" else 1))
    if match := re.fullmatch(rf"(?:last )?([0-9]+) {_UNIT_PATTERN}", term):
        return build_range(match[2], 1 - int(match[1]), int(match[1]))
    for time_format, unit in _TIME_FORMATS.items():
        if time_format.count("%") == len(re.findall(r"[0-9]+", term)):
            return build_range(
                unit, 0, anchor=datetime.strptime(term.replace("/", "-"), time_format)
            )
    raise ValueError(term)


def _truncate_datetime(dt: datetime, unit: str) -> datetime:
    if unit in _MONTHS_PER_UNIT:
        return datetime(dt.year, dt.month - (dt.month - 1) % _MONTHS_PER_UNIT[unit], 1)
    # datetime.min is a Monday, so weeks truncate to Monday.
    return dt - (dt - datetime.min) % timedelta(**{f"{unit}s": 1})


def _step(dt: datetime, unit: str, count: int) -> datetime:
    if unit not in _MONTHS_PER_UNIT:
        return dt + timedelta(**{f"{unit}s": count})
    year, month = divmod(
        dt.year * 12 + dt.month - 1 + count * _MONTHS_PER_UNIT[unit], 12
    )
    return dt.replace(
        year=year,
        month=month + 1,
        day=min(dt.day, calendar.monthrange(year, month + 1)[1]),
    )
