"""Temporary storage for the intermediate tables of multi-step operators."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from sparkbi.storage import ManagedFolder
from sparkbi.workspace import SMALL_ROW_GROUPS, get_checkpoint_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A temporary directory on shared storage, deleted along with its tables when the ``with`` block exits.

    Stored tables survive executor loss, so their upstream shuffle files are cleaned up immediately. An operator
    therefore only needs enough disk space for its largest step, not for all steps combined.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._folder = ManagedFolder(spark, get_checkpoint_dir(spark), f"{prefix}-")
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        return write_scratch_table(df, f"{self._folder.uri}/{next(self._numbers)}")


def write_scratch_table(df: DataFrame, path: str, zstd_level: int = 3) -> DataFrame:
    """Write ``df`` as Parquet to a new directory and return a DataFrame that reads it back."""
    compression = {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": zstd_level,
    }
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.options(**compression, **SMALL_ROW_GROUPS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
