"""Shared scratch storage: run directories and checkpoints that survive executor loss."""

import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

_MAX_CONCURRENT_STEPS = 8

# Parquet readers decode thousands of rows of a row group at once, so rows with full request bodies need small groups.
SMALL_ROW_GROUPS = {
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "10",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="sparkbi-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs without an explicit target."""
    return f"{get_checkpoint_dir(spark)}/runs/{label}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and checkpoint the result to shared storage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df), observation.get


def materialize_partitioned(rows: DataFrame, partition_column: str) -> DataFrame:
    """Materialize ``rows`` as partitioned Parquet so that filters on ``partition_column`` can prune partitions."""
    staging_dir = new_run_dir(rows.sparkSession, "staged")
    rows.write.options(**SMALL_ROW_GROUPS).partitionBy(partition_column).parquet(
        staging_dir
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


def run_concurrently(*steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results once all have finished."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
