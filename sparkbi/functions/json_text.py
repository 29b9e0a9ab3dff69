"""Strict JSON parsing for string columns, and serialization of rows as JSON records."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, TimestampNTZType, TimestampType

from sparkbi.functions.names import quoted

# Epoch milliseconds, rounded down. Timezone-naive values are treated as UTC regardless of the session time zone.
_EPOCH_MILLIS_SQL = {
    DateType(): "unix_date({value}) * 86400000L",
    TimestampType(): "unix_millis({value})",
    TimestampNTZType(): (
        "unix_date(date({value})) * 86400000L"
        " + ({value} - cast(date({value}) AS timestamp_ntz)) div INTERVAL '0.001' SECOND"
    ),
}


def parse_json(text: Column, schema: str, single_quotes: bool = False) -> Column:
    """Parse ``text`` as JSON, returning null unless the entire input is valid and matches ``schema``.

    On its own, ``from_json`` ignores trailing content and returns partial results for malformed documents. Parsing the
    text as a single-element array followed by a sentinel field detects both. Malformed input could close that array
    early and continue, but cannot also be valid as an object member. The few inputs that contain a closing bracket
    are therefore parsed as a member too.
    """

    def parse_wrapped(prefix: str, suffix: str, fields_ddl: str) -> Column:
        options = {
            "allowSingleQuotes": str(single_quotes).lower(),
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "broken",
        }
        wrapped = F.concat(
            F.lit(f'{{"document":{prefix}'), text, F.lit(f'{suffix},"complete":true}}')
        )
        return F.from_json(
            wrapped, f"{fields_ddl}complete boolean, broken string", options
        )

    is_member = ~text.contains("]") | parse_wrapped("", "", "")["complete"]
    valid_records = F.filter(
        F.array(parse_wrapped("[", "]", f"document array<{schema}>, ")),
        lambda outer: outer["complete"]
        & outer["broken"].isNull()
        & (F.array_size(outer["document"]) == 1)
        & is_member,
    )
    return F.get(F.get(valid_records, 0)["document"], 0)


def json_literal(value: object, schema: str) -> Column:
    """Build a large or nested literal from a single JSON string that the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def extract_json_fields(text: Column, keys: Iterable[str]) -> Column:
    """Extract top-level members into a struct, preserving their JSON types. Return null for non-object input."""
    return parse_json(
        text, f"struct<{', '.join(f'{quoted(key)}: variant' for key in keys)}>"
    )


def json_string(member: Column) -> Column:
    """Return the member's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(member) == "STRING", member.try_cast("string"))


def as_json_integer(member: Column) -> Column:
    """Return the member's value if it is an unquoted integer, otherwise null."""
    return F.when(F.schema_of_variant(member) == "BIGINT", member.try_cast("bigint"))


def as_json_array(member: Column) -> Column:
    """Return the member's elements if it is a JSON array, otherwise null."""
    return member.try_cast("array<variant>")


def to_json_record(fields: Iterable[StructField]) -> Column:
    """Serialize the columns as a compact JSON object, preserving nulls and writing times as epoch milliseconds."""
    members = ", ".join(
        _EPOCH_MILLIS_SQL.get(field.dataType, "{value}").format(
            value=quoted(field.name)
        )
        + f" AS {quoted(field.name)}"
        for field in fields
    )
    return F.to_json(F.expr(f"struct({members})"), {"ignoreNullFields": "false"})
