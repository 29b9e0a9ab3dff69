"""Quoting helpers for column names that may contain dots, spaces or backticks."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with the literal name ``name``."""
    return F.col(quoted(name))


def columns_to_struct(names: Iterable[str]) -> Column:
    """Combine the named columns into a struct."""
    return F.expr(f"struct({', '.join(map(quoted, names))})")
