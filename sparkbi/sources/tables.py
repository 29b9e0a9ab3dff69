"""Readers for input tables, stored as Parquet files or directories named ``<name>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from sparkbi.settings import BYTES_PER_BATCH
from sparkbi.storage import Location

SETTLEMENT_LINES_SCHEMA = """
    line_id bigint, partner_key string, week_file string, send_file_name string, billing_info_id bigint,
    anonymized_file_name string, folder_name string, material string, business_partner bigint, country string,
    ordered_at timestamp_ntz, amount double, currency string, description string, loaded_at timestamp_ntz
"""
USER_ATTRIBUTES_SCHEMA = """
    record_id bigint, external_id string, user_id string, table_partition date, email string,
    store_name string, country string, order_count bigint, opted_in boolean, last_order_at timestamp_ntz
"""

# Explicit schemas that the jobs depend on. Tables exported or delivered in full use the schema in their files.
SCHEMAS = {
    "bucket_objects": "object_name string, bucket_name string, size_bytes bigint, updated_at timestamp_ntz",
    "config_files": "file_path string, job_kind string, body string",
    "dashboard_tiles": """
        tile_id bigint, dashboard_id bigint, title string, dimension string,
        filters array<struct<field: string, allowed: string>>
    """,
    "delivery_log": """
        call_id bigint, service string, table_partition date, split_no int, user_key string, attempt int,
        sent_at timestamp_ntz, latency_ms int, body string
    """,
    "expression_tiles": """
        tile_id bigint, title string, dimension string, filters array<struct<field: string, allowed: string>>
    """,
    "file_lines": "file_name string, folder string, line_no bigint, line_text string",
    "report_catalog": "item_id bigint, kind string, item_name string, parent_id bigint",
    "sheet_rows": "sheet_url string, row_no bigint, cells array<string>",
    "status_polls": """
        poll_id bigint, project string, dataset string, table_name string, polled_at timestamp_ntz, body string
    """,
    "view_measures": """
        line_id bigint, view_id bigint, country string, report_date date, branch string,
        measure_names string, measure_values string
    """,
}


def is_table_name(name: str) -> bool:
    """Check that a name is a literal path segment, with no glob characters or path traversal."""
    return name not in ("", ".", "..") and set(name).isdisjoint("/\\*?[]{}")


def table_path(data_dir: str, name: str, extension: str = "parquet") -> str:
    """Validate the table name and return its path under ``data_dir``."""
    if not is_table_name(name):
        raise ValueError(f"{name!r} is not a table name")
    return f"{data_dir.rstrip('/')}/{name}.{extension}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, applying its schema from ``SCHEMAS`` if one is defined."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table as a file stream with an explicit schema, processing each file once."""
    # By default Spark skips files more than a week older than the latest one, which would drop late-arriving data.
    options = {"maxBytesPerTrigger": BYTES_PER_BATCH.of(spark), "maxFileAge": "36500d"}
    path = table_path(data_dir, name)
    if Location(spark, path).is_file():
        # The file source requires a directory or glob, so use a glob that matches only this file.
        path = table_path(data_dir, name, "{parquet}")
    return (
        spark.readStream.schema(schema or SCHEMAS[name])
        .options(**options)
        .parquet(path)
    )
