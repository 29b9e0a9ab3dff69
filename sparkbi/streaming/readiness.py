"""Streaming job that tracks the load status of warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.readiness.polls import TABLE_KEY, get_latest_table_states
from sparkbi.registry import job
from sparkbi.sinks.merged_table import MergedTable
from sparkbi.sources.tables import stream_table
from sparkbi.streaming.runner import run_stream
from sparkbi.workspace import materialize, new_run_dir

_STATE_COLUMNS = ("poll_id", "polled_at", "status", "ready", "poll_count")


def open_readiness_table(spark: SparkSession, target: str) -> MergedTable:
    """Open the table that stores the latest poll and the poll count for each warehouse table."""
    schema = """
        project string, dataset string, table_name string,
        poll_id bigint, polled_at timestamp_ntz, status string, ready boolean, poll_count bigint
    """
    return MergedTable(spark, f"{target}/readiness", schema, _latest_states)


def track_readiness(
    polls_df: DataFrame, target: str, every: str | None = None
) -> DataFrame:
    """Update the readiness table using a stateful aggregation that keeps one small state row per table."""
    table = open_readiness_table(polls_df.sparkSession, target)

    def upsert_batch(states: DataFrame, batch_id: int) -> None:
        # Spark only commits state when the batch is computed, so materialize it even if the table already has it.
        table.upsert(batch_id, materialize(states))

    run_stream(
        get_latest_table_states(polls_df, F.count("*").alias("poll_count")),
        upsert_batch,
        target,
        every,
        "update",
    )
    return table.read()


def _latest_states(states: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*_STATE_COLUMNS), "poll_count").alias("latest")
    return states.groupBy(*TABLE_KEY).agg(latest).select(*TABLE_KEY, "latest.*")


@job
def stream_table_readiness(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track which warehouse tables are loaded, using the stream of readiness poll responses."""
    polls_df = stream_table(spark, data_dir, "status_polls")
    return track_readiness(
        polls_df, target or new_run_dir(spark, "stream_table_readiness"), every
    )
