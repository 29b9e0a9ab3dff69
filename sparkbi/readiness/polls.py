"""Parse and evaluate responses from the table load status service."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.functions.json_text import extract_json_fields, json_string, parse_json
from sparkbi.operators.joins import Lookup, join_lookup
from sparkbi.registry import job
from sparkbi.sources.tables import read_table

logger = logging.getLogger(__name__)

TABLE_KEY = ("project", "dataset", "table_name")

# The status of a loaded table, and the result messages of a readiness check.
READY_STATUS = "FINALIZED"
READY_MESSAGE = "ETL OK: status FINALIZED"
FAILURE_PREFIX = "ETL FAIL: "
UNKNOWN_FAILURE = "Unknown status or error"

# Retry policy for a scheduled job waiting on its source table.
MAX_RETRIES = 18
RETRY_DELAY_SECONDS = 600


class TableName(NamedTuple):
    """A fully qualified warehouse table name."""

    project: str
    dataset: str
    table_name: str

    @classmethod
    def parse(cls, qualified_name: str) -> "TableName":
        parts = qualified_name.rsplit(".", 2)
        if len(parts) != len(cls._fields):
            raise ValueError(
                f"{qualified_name!r} is not of the form project.dataset.table"
            )
        return cls(*parts)


class TableNotReady(RuntimeError):
    """Raised when a job's source table hasn't finished loading."""


def is_ready_response(body: Column) -> Column:
    """Check whether a response reports its table as loaded. Cheaper than parsing the full response."""
    return _is_ready(parse_json(body, "struct<status: string>")["status"])


def parse_responses(polls: DataFrame) -> DataFrame:
    """Add ``status`` and ``error`` columns parsed from ``body``, plus a ``ready`` flag."""
    return (
        polls.withColumn(
            "_answer", extract_json_fields(F.col("body"), ["status", "error"])
        )
        .withColumns(
            {key: json_string(F.col(f"_answer.{key}")) for key in ("status", "error")}
        )
        .withColumn("ready", _is_ready(F.col("status")))
        .drop("_answer")
    )


def get_latest_table_states(polls: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each table's latest poll with its parsed response, plus ``extra_aggs`` over all of its polls."""
    latest = F.max(F.struct("polled_at", "poll_id", "body")).alias("_newest")
    return parse_responses(
        polls.groupBy(*TABLE_KEY)
        .agg(latest, *extra_aggs)
        .select("*", "_newest.*")
        .drop("_newest")
    )


def readiness_message() -> Column:
    """Build the readiness check's success or failure message for a table state."""
    failure = F.concat(
        F.lit(FAILURE_PREFIX), F.coalesce("status", "error", F.lit(UNKNOWN_FAILURE))
    )
    return F.when(F.col("ready"), READY_MESSAGE).otherwise(failure)


def require_loaded(polls: DataFrame, table: TableName) -> None:
    """Raise :class:`TableNotReady` unless the table's latest poll reports it as loaded."""
    for column, value in table._asdict().items():
        polls = polls.where(F.col(column) == value)
    rows = get_latest_table_states(polls).select(readiness_message()).collect()
    message = rows[0][0] if rows else FAILURE_PREFIX + UNKNOWN_FAILURE
    if message != READY_MESSAGE:
        raise TableNotReady(f"{'.'.join(table)}: {message}")


def is_loaded(polls: DataFrame, table: TableName) -> bool:
    """Return whether the table is loaded, for jobs that skip the run instead of failing when it isn't."""
    try:
        require_loaded(polls, table)
    except TableNotReady as exc:
        logger.warning("Skipped. %s", exc)
        return False
    return True


def classify_polls(polls: DataFrame) -> DataFrame:
    """Classify each poll as ``ready``, ``not_ready``, ``error`` or ``unknown``."""
    verdict = (
        F.when(F.col("ready"), "ready")
        .when(F.col("status").isNotNull(), "not_ready")
        .when(F.col("error").isNotNull(), "error")
        .otherwise("unknown")
    )
    return parse_responses(polls).select(
        "poll_id", "status", "error", verdict.alias("verdict")
    )


def compute_daily_waits(polls: DataFrame, timeout_seconds: int) -> DataFrame:
    """Compute the first poll time, first ready time, failed poll count and outcome per table and day."""
    day_key = [*TABLE_KEY, "poll_day"]
    polls = polls.withColumn("poll_day", F.col("polled_at").cast("date"))
    first_ready = F.min(
        F.when(is_ready_response(F.col("body")), F.col("polled_at"))
    ).alias("ready_at")
    ready_times = Lookup.of(polls.groupBy(*day_key).agg(first_ready))
    ready_at = F.col("ready_at")
    waits = (
        join_lookup(polls, ready_times, day_key)
        .groupBy(*day_key)
        .agg(
            F.min("polled_at").alias("first_poll_at"),
            F.min(ready_at).alias("ready_at"),
            F.count_if(ready_at.isNull() | (F.col("polled_at") < ready_at)).alias(
                "failed_polls"
            ),
        )
    )
    in_time = ready_at - F.col("first_poll_at") <= F.make_dt_interval(
        secs=F.lit(timeout_seconds)
    )
    return waits.withColumn(
        "outcome",
        F.when(ready_at.isNull(), "never").when(in_time, "in_time").otherwise("late"),
    )


def _is_ready(status: Column) -> Column:
    return F.coalesce(status.rlike(rf"(?i)\A{READY_STATUS}\z"), F.lit(False))


@job
def status_poll_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the status and error from each raw readiness response and classify it."""
    return classify_polls(read_table(spark, data_dir, "status_polls"))


@job
def table_wait_outcomes(
    spark: SparkSession,
    data_dir: str,
    retries: int = MAX_RETRIES,
    retry_delay_seconds: int = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Report daily wait times per table, and whether each table was ready within the retry window."""
    return compute_daily_waits(
        read_table(spark, data_dir, "status_polls"), retries * retry_delay_seconds
    )
