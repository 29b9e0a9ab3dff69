"""Helpers to select, insert and clean columns. Unlike in Spark, column lookups here are case-sensitive."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StringType

from sparkbi.functions.names import named, quoted
from sparkbi.functions.text import remove_line_breaks


def require_columns(table: DataFrame, names: Collection[str]) -> None:
    """Raise ``ValueError`` if any of the columns is missing from the table."""
    missing = [name for name in names if name not in table.columns]
    if missing:
        raise ValueError(f"The table has no column {', '.join(map(repr, missing))}")


def get_text_columns(table: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    ]


def get_columns_except(table: DataFrame, names: Collection[str]) -> list[str]:
    """Return the column names not in ``names``, in schema order."""
    return [name for name in table.columns if name not in names]


def drop_columns(table: DataFrame, names: Collection[str]) -> DataFrame:
    """Drop the given columns, ignoring any that don't exist."""
    return table.selectExpr(*map(quoted, get_columns_except(table, names)))


def select_except(table: DataFrame, names: Collection[str]) -> DataFrame:
    """Drop the given columns, raising on unknown names so that a typo can't leak a column into the output."""
    require_columns(table, names)
    return drop_columns(table, names)


def insert_after(table: DataFrame, anchor: str, name: str, value: Column) -> DataFrame:
    """Add a column directly after ``anchor``."""
    require_columns(table, [anchor])
    if name.lower() in map(str.lower, table.columns):
        raise ValueError(f"The table already has a column {name!r}")
    columns: list[Column | str] = [quoted(column) for column in table.columns]
    columns.insert(table.columns.index(anchor) + 1, value.alias(name))
    return table.select(*columns)


def strip_line_breaks(table: DataFrame) -> DataFrame:
    """Remove tabs and line breaks from every string column, leaving other columns unchanged."""
    return table.withColumns(
        {name: remove_line_breaks(named(name)) for name in get_text_columns(table)}
    )
