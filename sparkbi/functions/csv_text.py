"""Column expressions for strict parsing and serialization of individual RFC 4180 CSV records."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkbi.functions.names import quoted

# Use RFC 4180 quoting and preserve whitespace and embedded line breaks. Nulls are written as unquoted empty
# fields and empty strings as "", so the two remain distinguishable.
CSV_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# Possessive quantifiers prevent backtracking, keeping matching linear and avoiding stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def parse_csv_fields(line: Column) -> Column:
    """Parse a CSV record into an array of unquoted fields, or return null if it is malformed.

    Spark's ``from_csv`` silently repairs stray and unclosed quotes, which would hide truncated lines.
    """

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    is_plain = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    return F.when(is_plain, F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), F.transform(raw_fields, unquote)
    )


def struct_to_csv(record: Column) -> Column:
    """Serialize a struct as a CSV record without a line terminator.

    A record with a single null field is written as a quoted empty string, because readers skip blank lines.
    """
    return F.coalesce(F.to_csv(record, CSV_DIALECT | TIME_FORMATS), F.lit('""'))


def array_to_csv(column: str, quote_empty: bool = True) -> Column:
    """Serialize a string array column as a CSV record without a line terminator.

    A record with a single empty string is quoted regardless of ``quote_empty``, because readers skip blank lines.
    """
    quoted_column = quoted(column)
    return F.expr(f"""array_join(transform({quoted_column}, cell -> CASE
            WHEN cell = '' AND ({quote_empty} OR size({quoted_column}) = 1) OR cell RLIKE r'[",\\r\\n]'
            THEN concat('"', replace(cell, '"', '""'), '"')
            ELSE cell END), ',', '')""")


def csv_header(names: Iterable[str]) -> str:
    """Format column names as a CSV header row."""
    return ",".join(
        '"' + name.replace('"', '""') + '"' if set(name) & set(',"\r\n') else name
        for name in names
    )
