"""Load raw CSV lines with an explicit schema, recording a validation error for each invalid line."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.functions.csv_text import parse_csv_fields
from sparkbi.functions.names import named
from sparkbi.registry import job
from sparkbi.sinks.tables import save_counts, save_report, save_table
from sparkbi.sources.folders import read_file_lines
from sparkbi.workspace import materialize_with_metrics, new_run_dir, run_concurrently

# Report schema: column names and types, in CSV field order.
REPORT_COLUMNS = {
    "order_id": "bigint",
    "business_partner": "bigint",
    "order_date": "date",
    "amount": "double",
    "currency": "string",
    "reason": "string",
}

# Required format for each type. A plain cast would also accept padded text, '4d' or '2022-9'.
_TYPE_PATTERNS = {
    "bigint": r"\A-?[0-9]++\z",
    "double": r"\A-?[0-9]++(?:\.[0-9]++)?\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "boolean": r"(?i)\A(?:true|false)\z",
}


def parse_typed(
    lines: DataFrame, columns: Mapping[str, str] = REPORT_COLUMNS
) -> DataFrame:
    """Add typed columns and an ``error``: ``shape`` for a malformed line, the first invalid column's name, or null.

    Empty fields are valid and parse as null. All typed columns are null for a line with an error.
    """
    raw_values = {
        name: F.get("_fields", position) for position, name in enumerate(columns)
    }
    error = F.when(~F.array_size("_fields").eqNullSafe(len(columns)), "shape")
    for name, raw_value in raw_values.items():
        error = error.when((raw_value != "") & named(name).isNull(), name)
    return (
        lines.withColumn("_fields", parse_csv_fields(F.col("line_text")))
        .withColumns(
            {
                name: _cast_if_valid(raw_value, columns[name])
                for name, raw_value in raw_values.items()
            }
        )
        .withColumn("error", error)
        .withColumns(
            {name: F.when(F.col("error").isNull(), named(name)) for name in columns}
        )
        .drop("_fields")
    )


def load_typed(
    lines: DataFrame,
    target: str,
    name: str,
    columns: Mapping[str, str] = REPORT_COLUMNS,
) -> DataFrame:
    """Overwrite table ``name`` with the valid rows, quarantine the invalid ones, and return all parsed rows."""
    invalid = F.col("error").isNotNull()
    parsed, counts = materialize_with_metrics(
        parse_typed(lines.where("line_no > 0"), columns).withColumn(
            "line_text", F.when(invalid, F.col("line_text"))
        ),
        loaded=F.count_if(~invalid),
        rejected=F.count_if(invalid),
    )
    rejected = parsed.where(invalid).select(
        "file_name", "line_no", "error", "line_text"
    )
    run_concurrently(
        lambda: save_table(
            parsed.where(~invalid).drop("line_text", "error"), target, name
        ),
        lambda: save_report(rejected, target, "rejected_lines"),
        lambda: save_counts(lines.sparkSession, counts, target, "load_counts"),
    )
    return parsed.drop("line_text")


def _cast_if_valid(raw_value: Column, data_type: str) -> Column:
    if data_type == "string":
        return F.when(raw_value != "", raw_value)
    if data_type not in _TYPE_PATTERNS:
        raise ValueError(
            f"Can't load {data_type}; the types are string, {', '.join(_TYPE_PATTERNS)}"
        )
    return F.when(
        raw_value.rlike(_TYPE_PATTERNS[data_type]), raw_value.try_cast(data_type)
    )


@job
def csv_typed_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load raw report files into the typed table ``report_lines``, and report validation errors per line."""
    lines = read_file_lines(spark, data_dir, "compare", files_dir)
    return load_typed(
        lines, target or new_run_dir(spark, "csv_typed_load"), "report_lines"
    )
