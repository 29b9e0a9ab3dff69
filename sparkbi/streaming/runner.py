"""Shared streaming helpers for checkpointed micro-batch execution, quarantining and deduplication."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.sinks.merged_table import MergedTable
from sparkbi.sinks.tables import REPORTS_FOLDER
from sparkbi.workspace import materialize, materialize_with_metrics

BatchHandler = Callable[[DataFrame, int], None]


def run_stream(
    stream_df: DataFrame,
    handler: BatchHandler,
    target: str,
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``handler`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
    writer = stream_df.writeStream.foreachBatch(handler).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", f"{target}/_checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def quarantine(invalid_df: DataFrame, target: str, name: str, batch_id: int) -> None:
    """Write a batch's invalid rows to a report. A replayed batch overwrites its own partition."""
    invalid_df.write.mode("overwrite").parquet(
        f"{target}/{REPORTS_FOLDER}/{name}.parquet/batch_no={batch_id}"
    )


def with_deduplication(
    spark: SparkSession, key: str, handler: BatchHandler, target: str
) -> BatchHandler:
    """Wrap ``handler`` to deduplicate its input on the integer column ``key``, across batches and restarts.

    Seen IDs can never expire, so they are stored in Parquet instead of the executors' state stores.
    Each batch reads only the stored IDs within its key range, which is a small set when IDs increase over time.
    """
    seen_ids = MergedTable(spark, f"{target}/_seen_ids", f"{key} bigint")

    def process_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        if not seen_ids.lacks(batch_id):
            return
        deduped_df, key_range = materialize_with_metrics(
            batch_df.dropDuplicates([key]), low=F.min(key), high=F.max(key)
        )
        if seen_ids.step >= 0:
            deduped_df = materialize(
                deduped_df.join(
                    seen_ids.read().where(
                        F.col(key).between(key_range["low"], key_range["high"])
                    ),
                    key,
                    "anti",
                )
            )
        # Commit the IDs last so that an interrupted batch reprocesses the same rows on replay.
        handler(deduped_df, batch_id)
        seen_ids.upsert(batch_id, deduped_df.select(key).sortWithinPartitions(key))

    return process_new_rows
