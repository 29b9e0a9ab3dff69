"""Export manifests, which record each file's storage path and track outdated files from previous runs."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbi.functions.names import quoted
from sparkbi.sinks.tables import REPORTS_FOLDER, save_report
from sparkbi.sources.tables import table_path
from sparkbi.storage import Location
from sparkbi.workspace import materialize_with_metrics

logger = logging.getLogger(__name__)

WRITE_RESULT_COLUMNS = ("stored_as", "size_bytes")


def with_write_results(
    plan: DataFrame, write_results: DataFrame, path_col: str = "path"
) -> DataFrame:
    """Add ``stored_as`` and ``size_bytes`` for each row's file. Both are null if no file was written."""
    written = write_results.select(F.col("path").alias(path_col), *WRITE_RESULT_COLUMNS)
    return plan.join(written, path_col, "left").select(
        *map(quoted, plan.columns), *WRITE_RESULT_COLUMNS
    )


def save_manifest(manifest: DataFrame, target: str, name: str) -> DataFrame:
    """Save a manifest, which must have a ``stored_as`` column, as the report ``name``.

    Files listed in previous manifests but not in this one are recorded in the report ``<name>_outdated``. They are not
    deleted: partners may have been notified about them, and a job never removes files delivered by another run.
    """
    spark = manifest.sparkSession
    outdated_name = f"{name}_outdated"
    report_paths = [
        table_path(f"{target}/{REPORTS_FOLDER}", report)
        for report in (name, outdated_name)
    ]
    if existing_paths := [
        path for path in report_paths if Location(spark, path).exists()
    ]:
        previous = (
            spark.read.schema("stored_as string")
            .parquet(*existing_paths)
            .withColumn("is_current", F.lit(False))
        )
        all_files = previous.union(manifest.select("stored_as", F.lit(True))).dropna()
        outdated, metrics = materialize_with_metrics(
            all_files.groupBy("stored_as")
            .agg(F.bool_or("is_current").alias("is_current"))
            .where("NOT is_current"),
            files=F.count("*"),
        )
        save_report(outdated.select("stored_as"), target, outdated_name)
        if metrics["files"]:
            logger.warning(
                "%d files in %s are outdated; see the report %s",
                metrics["files"],
                target,
                outdated_name,
            )
    return save_report(manifest, target, name)
