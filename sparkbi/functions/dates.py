"""Date and timestamp helpers for weekly exports and notifications, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_suffix(date_col: Column) -> Column:
    """Return the Sunday before the date's Monday-to-Sunday week. A Sunday maps to the previous Sunday."""
    date_col = date_col.cast("date")
    return F.date_sub(date_col, F.weekday(date_col) + 1)


def surrounding_days(
    date_col: Column, days_before: int = 7, days_after: int = 6
) -> Column:
    """Return an array of consecutive dates around and including ``date_col``."""
    return F.sequence(
        F.date_sub(date_col, days_before), F.date_add(date_col, days_after)
    )


def shift_timestamp(timestamp_col: Column, offset: timedelta) -> Column:
    """Add ``offset``, truncated to whole seconds, to a timestamp."""
    return timestamp_col + F.expr(f"INTERVAL {int(offset.total_seconds())} SECONDS")


def format_timestamp(timestamp_col: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(timestamp_col.cast("string"), ".", 1)


def format_datetime_call(date_col: Column) -> Column:
    """Format a date as a constructor call for scheduler configs, e.g. ``datetime(2022, 9, 18)``."""
    return F.format_string(
        "datetime(%d, %d, %d)", F.year(date_col), F.month(date_col), F.day(date_col)
    )
