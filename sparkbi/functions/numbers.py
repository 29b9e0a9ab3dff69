"""Parsing helpers for formatted numbers in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def strip_number_formatting(text: Column) -> Column:
    """Remove thousands separators, dollar and percent signs, and leading and trailing spaces."""
    return F.trim(F.translate(text, ",$%", ""))


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal number as a double. Return null for any other text, such as ``NaN`` or ``4d``."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is not finite, such as after an overflow."""
    return F.when(F.abs(number) < float("inf"), number)
