"""Streaming jobs that track user records and service responses during deliveries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.delivery.answers import USER_DAY_KEY, get_track_calls, with_success_flag
from sparkbi.delivery.profiles import get_latest_records
from sparkbi.functions.text import is_non_empty
from sparkbi.operators.joins import Lookup, join_lookup, join_salted
from sparkbi.registry import job
from sparkbi.sinks.merged_table import MergedTable
from sparkbi.sources.tables import USER_ATTRIBUTES_SCHEMA, stream_table
from sparkbi.streaming.runner import with_deduplication, quarantine, run_stream
from sparkbi.workspace import materialize_with_metrics, new_run_dir, run_concurrently

_ROW_SCHEMA = "record_id bigint, external_id string, table_partition date"
_WINDOW_COUNT_COLUMNS = ("call_count", "failed_count", "unanswered_count")


def open_profile_table(spark: SparkSession, target: str) -> MergedTable:
    """Open the table that stores the latest record for each user."""
    schema = """
        user_id string, record_id bigint, external_id string, table_partition date, email string,
        store_name string, country string, order_count bigint, opted_in boolean, last_order_at timestamp_ntz
    """
    return MergedTable(
        spark,
        f"{target}/profiles",
        schema,
        lambda rows: get_latest_records(rows, ["user_id"]),
    )


def open_window_table(spark: SparkSession, target: str) -> MergedTable:
    """Open the table of total, failed and unanswered call counts per service and time window."""
    schema = f"service string, window_start timestamp_ntz, {', '.join(f'{name} bigint' for name in _WINDOW_COUNT_COLUMNS)}"
    return MergedTable(spark, f"{target}/windows", schema, _merge_window_counts)


def open_confirmation_table(spark: SparkSession, target: str) -> MergedTable:
    """Open the table of the earliest successful call for each record's user, on its partition date or the next day."""
    return MergedTable(
        spark,
        f"{target}/confirmations",
        f"{_ROW_SCHEMA}, confirmed_at timestamp_ntz",
        _keep_earliest_confirmations,
    )


def track_profiles(
    users_df: DataFrame, target: str, every: str | None = None
) -> DataFrame:
    """Upsert user records into the profile table, quarantining those without a ``user_id``."""
    table = open_profile_table(users_df.sparkSession, target)
    has_user_id = is_non_empty(F.col("user_id"))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            lambda: quarantine(
                batch_df.where(~has_user_id), target, "rows_without_user", batch_id
            ),
            lambda: table.upsert(batch_id, batch_df.where(has_user_id)),
        )

    run_stream(users_df, upsert_batch, target, every)
    return table.read()


def track_failures(
    log_df: DataFrame,
    target: str,
    every: str | None = None,
    window_duration: str = "10 minutes",
) -> DataFrame:
    """Incrementally update the windowed call counts, deduplicating by ``call_id``."""
    spark = log_df.sparkSession
    table = open_window_table(spark, target)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, _to_window_counts(batch_df, window_duration))

    calls_df = log_df.select("call_id", "service", "sent_at", "body")
    run_stream(
        calls_df,
        with_deduplication(spark, "call_id", upsert_batch, target),
        target,
        every,
    )
    return table.read()


def track_confirmations(
    users_df: DataFrame, log_df: DataFrame, target: str, every: str | None = None
) -> DataFrame:
    """Incrementally update the confirmation table. Records and their responses may arrive in either order.

    A stream-stream join would pair every record of a high-volume user with every call. Instead, responses are
    reduced to the earliest per user and day, and each micro-batch is joined to the other stream's stored rows,
    filtered to the partition dates in that batch.
    """
    spark = users_df.sparkSession
    records_df = users_df.where(is_non_empty(F.col("external_id"))).select(
        "record_id", *USER_DAY_KEY
    )
    is_on_time = F.datediff(F.col("sent_at").cast("date"), "table_partition").between(
        0, 1
    )
    responses_df = (
        get_track_calls(log_df.where(is_on_time))
        .where("ok")
        .select(*USER_DAY_KEY, F.col("sent_at").alias("confirmed_at"))
    )
    record_table = MergedTable(spark, f"{target}/_rows", _ROW_SCHEMA)
    response_table = MergedTable(
        spark, f"{target}/_answers", responses_df.schema, _keep_earliest_confirmations
    )
    confirmation_table = open_confirmation_table(spark, target)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df, metrics = materialize_with_metrics(
            batch_df, days=F.collect_set(F.col("table_partition").cast("string"))
        )
        partition_filter = F.col("table_partition").isin(
            [date.fromisoformat(day) for day in metrics["days"]]
        )
        new_records_df = batch_df.where("record_id IS NOT NULL").select(
            *records_df.columns
        )
        new_responses = Lookup.of(
            _keep_earliest_confirmations(
                batch_df.where("record_id IS NULL").select(*responses_df.columns)
            )
        )
        matched_df = join_lookup(
            record_table.read().where(partition_filter).unionByName(new_records_df),
            new_responses,
            USER_DAY_KEY,
        )
        if response_table.step >= 0:
            matched_df = matched_df.unionByName(
                join_salted(
                    new_records_df,
                    response_table.read().where(partition_filter),
                    USER_DAY_KEY,
                )
            )
        run_concurrently(
            lambda: confirmation_table.upsert(batch_id, matched_df),
            lambda: record_table.upsert(batch_id, new_records_df),
            lambda: response_table.upsert(batch_id, new_responses.rows),
        )

    run_stream(
        records_df.unionByName(responses_df, allowMissingColumns=True),
        upsert_batch,
        target,
        every,
    )
    return confirmation_table.read()


def _to_window_counts(calls_df: DataFrame, window_duration: str) -> DataFrame:
    return with_success_flag(calls_df).select(
        "service",
        F.window("sent_at", window_duration)["start"].alias("window_start"),
        F.lit(1).cast("bigint").alias("call_count"),
        (~F.col("ok")).cast("bigint").alias("failed_count"),
        F.col("body").isNull().cast("bigint").alias("unanswered_count"),
    )


def _merge_window_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in _WINDOW_COUNT_COLUMNS)
    return counts.groupBy("service", "window_start").agg(*sum_exprs)


def _keep_earliest_confirmations(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.drop("confirmed_at").columns).agg(
        F.min("confirmed_at").alias("confirmed_at")
    )


@job
def stream_profile_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert user records into a profile table as they arrive."""
    users_df = stream_table(spark, data_dir, "user_attributes", USER_ATTRIBUTES_SCHEMA)
    return track_profiles(
        users_df, target or new_run_dir(spark, "stream_profile_upsert"), every
    )


@job
def stream_delivery_failures(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor deliveries by counting calls and failures per service in ten-minute tumbling windows."""
    log_df = stream_table(spark, data_dir, "delivery_log")
    return track_failures(
        log_df, target or new_run_dir(spark, "stream_delivery_failures"), every
    )


@job
def stream_delivery_confirmations(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Confirm deliveries by matching streamed user records to service responses."""
    users_df = stream_table(spark, data_dir, "user_attributes", USER_ATTRIBUTES_SCHEMA)
    log_df = stream_table(spark, data_dir, "delivery_log")
    return track_confirmations(
        users_df,
        log_df,
        target or new_run_dir(spark, "stream_delivery_confirmations"),
        every,
    )
