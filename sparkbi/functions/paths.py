"""Helpers for building and parsing slash-separated object paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for null values in file names.
MISSING_NAME = "None"


def concat_path(*parts: Column | str) -> Column:
    """Concatenate string literals and columns, rendering null values as ``None``."""
    return F.concat(
        *(
            (
                F.lit(part)
                if isinstance(part, str)
                else F.coalesce(part.cast("string"), F.lit(MISSING_NAME))
            )
            for part in parts
        )
    )


def base_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the part of the path before the last slash, or an empty string if there is no slash."""
    return F.left(path, F.length(path) - F.length(base_name(path)) - 1)


def extension(file_name: Column) -> Column:
    """Return the file extension, including the dot. Leading dots are ignored, so ``.csv`` has no extension."""
    return F.regexp_extract(file_name, r"(?s)\A\.*+.*(\.[^.]*+)\z", 1)


def path_segment(path: Column, position: int) -> Column:
    """Return the segment at the 1-based ``position``, counting empty segments, or null if out of range."""
    return F.get(F.split(path, "/"), position - 1)
