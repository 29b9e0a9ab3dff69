"""Text cleaning and encoding helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_empty(text: Column) -> Column:
    """Return whether the text is neither null nor empty."""
    return text.isNotNull() & (text != "")


def remove_line_breaks(text: Column) -> Column:
    r"""Remove tabs, line feeds, carriage returns, and the literal escape sequences ``\t``, ``\n`` and ``\r``."""
    return F.regexp_replace(text, r"\\[tnr]|[\t\n\r]", "")


def spaces_to_underscores(text: Column) -> Column:
    """Replace each space with an underscore."""
    return F.translate(text, " ", "_")


def slug(title: Column) -> Column:
    """Slugify a title for use as a folder name: ``Owner's A/B (old)`` becomes ``owners_a_and_b_old``."""
    return F.translate(
        F.replace(F.lower(title), F.lit("/"), F.lit("_and_")), " '()", "_"
    )


def split_on_commas(text: Column) -> Column:
    """Split the text on commas and trim spaces from each part, keeping empty parts."""
    return F.transform(F.split(text, ","), lambda part: F.trim(part))


def text_before(text: Column, delimiter: str) -> Column:
    """Return the text before the first ``delimiter``, or the entire text if it is not found."""
    return F.substring_index(text, delimiter, 1)


def form_encode(text: Column) -> Column:
    """URL-encode for a query string: keep letters, digits and ``_.-~``; use ``+`` for spaces and ``%XX`` otherwise."""
    return F.replace(
        F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A")),
        F.lit("%7E"),
        F.lit("~"),
    )
