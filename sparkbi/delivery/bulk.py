"""Bulk deliveries that send multiple rows per request."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.delivery.answers import IMPORT
from sparkbi.delivery.outcomes import Delivery
from sparkbi.delivery.rows import USER_TABLE
from sparkbi.delivery.senders import Sender, stand_in_csv_import, stand_in_ndjson_import
from sparkbi.functions.csv_text import csv_header, struct_to_csv
from sparkbi.functions.json_text import to_json_record, parse_json
from sparkbi.functions.names import columns_to_struct
from sparkbi.functions.text import is_non_empty
from sparkbi.operators.numbering import add_row_numbers, split_rows
from sparkbi.readiness.polls import TableName, is_loaded
from sparkbi.registry import job
from sparkbi.sinks.files import write_files
from sparkbi.sinks.tables import save_report
from sparkbi.sources.tables import read_table
from sparkbi.sources.warehouse import read_source
from sparkbi.storage import ManagedFolder
from sparkbi.task_storage import resolve_filesystem
from sparkbi.workspace import materialize, new_run_dir, run_concurrently

PROFILE_FIELDS = ("user_id", "store_name", "order_count", "last_order_at")

_SPLIT_SUMMARY_SCHEMA = """
    split_no int, first_record_id bigint, last_record_id bigint, header string,
    records_received bigint, keyed_records bigint, api_status int, ok boolean
"""


def upload_splits(
    table: DataFrame, target: str, sender: Sender, splits: int, key: str | None = None
) -> DataFrame:
    """Upload each split, including empty ones, as a CSV file with a header, and return one outcome per split.

    Rows are ordered by their unique ``key``, or by all columns if no key is given. Files are written in parallel and
    uploaded sequentially; a request's ``body`` is a binary stream. Rejections and record count mismatches are logged
    and the run continues, but a sender error aborts it. A restart skips previously accepted splits unless their
    content has changed.
    """
    spark = table.sparkSession
    columns = [*table.columns, "row_num"]
    path = F.format_string("split_%d.csv", "split_no").alias("path")
    numbered = split_rows(table, [key] if key else table.columns, splits)
    line = struct_to_csv(columns_to_struct(columns)).alias("line")
    lines = materialize(
        numbered.select(
            "split_no", "split_position", F.col(key or "row_num").alias("key"), line
        )
    )
    uploads = materialize(
        lines.unionByName(
            spark.range(0, splits, 1, 1).selectExpr("int(id) AS split_no"),
            allowMissingColumns=True,
        )
        .groupBy("split_no")
        .agg(
            path,
            F.min("key").alias("first_key"),
            F.max("key").alias("last_key"),
            F.count("line").alias("record_count"),
            F.bit_xor(F.xxhash64(F.coalesce("line", F.lit(csv_header(columns))))).alias(
                "digest"
            ),
        )
    )
    staging = ManagedFolder(spark, target, "_uploads-")
    send_file = partial(_send_file, sender=sender, folder_uri=staging.uri)
    delivery = Delivery(
        IMPORT,
        send_file,
        f"{target}/outcomes",
        ["split_no", "digest"],
        stop_on_error=True,
    )
    pending = delivery.unsent(uploads)
    try:
        files = pending.withColumns(
            {"header": F.lit(csv_header(columns)), "row_count": F.col("record_count")}
        )
        write_files(
            lines.select("*", path), files, staging.uri, position="split_position"
        )
        for split_no in range(splits):
            delivery.send(pending.where(F.col("split_no") == split_no))
    finally:
        staging.remove()
    return delivery.outcomes(uploads)


def summarize_splits(outcomes: DataFrame) -> DataFrame:
    """Return each split's key range, the header and record counts reported by the service, and its status."""
    response = parse_json(
        F.col("answer"),
        "struct<header: string, records: bigint, keyed_records: bigint>",
    )
    return outcomes.withColumn("receipt", response).selectExpr(
        "split_no",
        "first_key AS first_record_id",
        "last_key AS last_record_id",
        "receipt.header",
        "receipt.records AS records_received",
        "receipt.keyed_records",
        "try_cast(api_status AS int)",
        "ok",
    )


def build_ndjson_bodies(
    df: DataFrame, fields: Sequence[str], body_size: int, key: str = "record_id"
) -> DataFrame:
    """Batch consecutive rows into newline-delimited JSON request bodies of up to ``body_size`` records."""
    if body_size < 1:
        raise ValueError(f"A body must hold at least one record, not {body_size}")
    numbered = add_row_numbers(df.select(*dict.fromkeys([key, *fields])), [key])
    sorted_lines = F.sort_array(F.collect_list(F.struct("row_num", "line")))["line"]
    return (
        numbered.withColumn(
            "line", to_json_record(numbered.select(*fields, "row_num").schema)
        )
        .groupBy(F.expr(f"(row_num - 1) div {body_size}").alias("batch_no"))
        .agg(
            F.count("*").alias("record_count"),
            F.array_join(sorted_lines, "\n").alias("body"),
        )
        .withColumn("digest", F.xxhash64("body"))
    )


def _send_file(
    request: Mapping[str, Any], sender: Sender, folder_uri: str
) -> str | None:
    filesystem, folder = resolve_filesystem(folder_uri)
    with filesystem.open_input_file(f"{folder}/{request['path']}") as body:
        return sender({**request, "body": body})


@job
def profile_bulk_delivery(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    table: str = USER_TABLE,
    splits: int = 10,
    sender: Sender = stand_in_csv_import,
    key: str = "record_id",
) -> DataFrame:
    """Once the table is loaded, upload it sequentially to the profile service as CSV splits.

    Rows are ordered by their unique ``key``. If the table isn't loaded yet, nothing is sent and the result is empty.
    """
    source_table = TableName.parse(table)
    if not is_loaded(read_table(spark, data_dir, "status_polls"), source_table):
        return spark.createDataFrame([], _SPLIT_SUMMARY_SCHEMA)
    target = target or new_run_dir(spark, "profile_bulk_delivery")
    source_df = read_source(spark, data_dir, source_table)
    return summarize_splits(upload_splits(source_df, target, sender, splits, key))


@job
def profile_ndjson_delivery(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    body_size: int = 500,
    sender: Sender = stand_in_ndjson_import,
) -> DataFrame:
    """Send user profiles to the bulk import as newline-delimited JSON. Rows without a user ID are quarantined."""
    target = target or new_run_dir(spark, "profile_ndjson_delivery")
    users = read_table(spark, data_dir, "user_attributes")
    has_user_id = is_non_empty(F.col("user_id"))
    delivery = Delivery(IMPORT, sender, f"{target}/outcomes", ["batch_no", "digest"])
    outcomes, _ = run_concurrently(
        lambda: delivery.run(
            build_ndjson_bodies(users.where(has_user_id), PROFILE_FIELDS, body_size)
        ),
        lambda: save_report(users.where(~has_user_id), target, "unsent_rows"),
    )
    return outcomes.select("batch_no", "record_count", "body")
