"""Persist job outcomes so that an interrupted run can resume."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from sparkbi.sinks.merged_table import MergedTable
from sparkbi.storage import Location

_SCHEMA = """
    job_id string, step int, ended_at timestamp, outcome string, detail string, done_count bigint, failed_count bigint,
    attempt string
"""
_FILES_SCHEMA = (
    "job_id string, path string, stored_as string, size_bytes bigint, attempt string"
)


def job_id() -> Column:
    """Hash a config's path and contents into a job ID, so an edited config counts as a new job."""
    return F.sha2(F.to_json(F.array("file_path", "body")), 256)


def summarize_outcomes(items_by_job: GroupedData, failure_reason: Column) -> DataFrame:
    """Count each job's successful and failed files or requests, and list the distinct failure reasons."""
    distinct_reasons = F.array_join(F.sort_array(F.collect_set(failure_reason)), ", ")
    return items_by_job.agg(
        F.count_if(failure_reason.isNull()).alias("done_count"),
        F.count(failure_reason).alias("failed_count"),
        F.nullif(distinct_reasons, F.lit("")).alias("detail"),
    )


class Ledger:
    """Tracks the latest outcome and output files of each ``job_id`` for one run date."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._files = f"{folder}/files"
        self._table = MergedTable(spark, folder, _SCHEMA, _latest_entries)

    def entries(self) -> DataFrame:
        return self._table.read().drop("step")

    def files(self) -> DataFrame:
        """Return ``job_id``, ``path``, ``stored_as`` and ``size_bytes`` for files from each job's latest attempt."""
        if not Location(self._spark, self._files).exists():
            return self._spark.createDataFrame([], _FILES_SCHEMA).limit(0)
        output_files = self._spark.read.schema(_FILES_SCHEMA).parquet(
            self._files, recursiveFileLookup=True
        )
        return output_files.join(self.entries(), ["job_id", "attempt"], "semi")

    def unfinished(self, jobs: DataFrame) -> DataFrame:
        """Return the jobs that haven't succeeded yet."""
        return jobs.join(
            self.entries().where("outcome = 'succeeded'"), "job_id", "anti"
        )

    def record(
        self,
        results: DataFrame,
        stopped_outcome: str = "failed",
        files: DataFrame | None = None,
    ) -> None:
        """Record each job's success and failure counts or the ``problem`` that stopped it, and its output ``files``."""
        attempt_id = uuid4().hex
        if files is not None:
            output_files = files.select(
                "job_id",
                "path",
                "stored_as",
                "size_bytes",
                F.lit(attempt_id).alias("attempt"),
            )
            output_files.where("stored_as IS NOT NULL").write.parquet(
                f"{self._files}/{attempt_id}"
            )
        outcome = (
            F.when(F.col("problem").isNotNull(), stopped_outcome)
            .when(F.col("failed_count") == 0, "succeeded")
            .when(F.col("done_count") > 0, "partial")
            .otherwise("failed")
        )
        step = self._table.step + 1
        entry_cols = {
            "step": F.lit(step),
            "attempt": F.lit(attempt_id),
            "ended_at": F.current_timestamp(),
            "outcome": outcome,
            "detail": F.coalesce("problem", "detail"),
        }
        self._table.upsert(
            step,
            results.fillna(0, ["done_count", "failed_count"]).withColumns(entry_cols),
        )

    def record_stopped(
        self, jobs: DataFrame, reason: Column | str, outcome: str = "failed"
    ) -> None:
        """Record jobs that stopped before producing success and failure counts."""
        stopped = jobs.select("job_id", F.lit(reason).alias("problem"))
        self.record(
            stopped.selectExpr(
                "*", "string(NULL) AS detail", "0L AS done_count", "0L AS failed_count"
            ),
            outcome,
        )


def _latest_entries(entries: DataFrame) -> DataFrame:
    latest = F.max(
        F.struct(
            "step",
            "ended_at",
            "outcome",
            "detail",
            "done_count",
            "failed_count",
            "attempt",
        )
    )
    return (
        entries.groupBy("job_id")
        .agg(latest.alias("latest"))
        .select("job_id", "latest.*")
    )
