"""Writers for a job's output tables: results, manifests and quarantined rows."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.functions.csv_text import CSV_DIALECT, TIME_FORMATS
from sparkbi.sources.tables import table_path

logger = logging.getLogger(__name__)

REPORTS_FOLDER = "_reports"


def save_table(df: DataFrame, target: str, name: str) -> DataFrame:
    """Create or overwrite the Parquet table ``name`` and return a DataFrame that reads it back."""
    path = table_path(target, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_report(df: DataFrame, target: str, name: str) -> DataFrame:
    """Save a run report to the reports directory, separate from the delivered files."""
    return save_table(df, f"{target}/{REPORTS_FOLDER}", name)


def save_counts(
    spark: SparkSession, counts: Mapping[str, int], target: str, name: str
) -> DataFrame:
    """Log a run's counts and save them as a single-row report."""
    logger.info("%s: %s", name, dict(counts))
    df = spark.range(1, numPartitions=1).select(
        *(F.lit(n).cast("bigint").alias(key) for key, n in counts.items())
    )
    return save_report(df, target, name)


def save_csv(df: DataFrame, target: str, name: str, gzip: bool = False) -> str:
    """Write ``df`` as a directory of CSV part files, each with a header, and return the directory path."""
    path = table_path(target, name, "csv.gz" if gzip else "csv")
    if len(df.columns) == 1:
        # A null in the only column would be a blank line, which Spark drops; an empty string preserves the row.
        df = df.select(df[0].cast("string")).fillna("").toDF(*df.columns)
    writer = df.write.mode("overwrite").options(**CSV_DIALECT, **TIME_FORMATS)
    writer.csv(path, header=True, compression="gzip" if gzip else "none")
    return path
