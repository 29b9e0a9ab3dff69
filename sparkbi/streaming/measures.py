"""Incrementally pivot a stream of long-format measures into a wide table of means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.operators.pivot import parse_numbers
from sparkbi.registry import job
from sparkbi.sinks.merged_table import MergedTable
from sparkbi.sources.tables import stream_table
from sparkbi.streaming.runner import quarantine, run_stream
from sparkbi.views.measures import STANDARD_MEASURES
from sparkbi.workspace import new_run_dir, run_concurrently

DAY_KEY = ("view_id", "country", "report_date")


def read_means(spark: SparkSession, target: str) -> DataFrame:
    """Return the current mean of each standard measure per view, country and day."""
    mean_exprs = (
        f"try_divide({column}_sum, {column}_count) AS {column}"
        for column in STANDARD_MEASURES
    )
    wide_df = _open_totals_table(spark, target).read().selectExpr(*DAY_KEY, *mean_exprs)
    return wide_df.dropna(how="all", subset=list(STANDARD_MEASURES))


def track_means(
    measures_df: DataFrame, target: str, every: str | None = None
) -> DataFrame:
    """Incrementally update the means, quarantining rows with non-numeric values in the ``bad_values`` report."""
    table = _open_totals_table(measures_df.sparkSession, target)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            lambda: quarantine(
                batch_df.where("outcome = 'bad'").select(*measures_df.columns),
                target,
                "bad_values",
                batch_id,
            ),
            lambda: table.upsert(batch_id, _to_totals(batch_df)),
        )

    run_stream(
        parse_numbers(measures_df, "measure_values"), upsert_batch, target, every
    )
    return read_means(measures_df.sparkSession, target)


def _open_totals_table(spark: SparkSession, target: str) -> MergedTable:
    """Open the table of per-measure sums and counts. Unlike means, these can be merged across batches."""
    totals_ddl = ", ".join(
        f"{column}_sum double, {column}_count bigint" for column in STANDARD_MEASURES
    )
    return MergedTable(
        spark,
        f"{target}/means",
        f"view_id bigint, country string, report_date date, {totals_ddl}",
        _merge_totals,
    )


def _to_totals(parsed_df: DataFrame) -> DataFrame:
    totals = []
    for column, measure in STANDARD_MEASURES.items():
        value = F.when(F.col("measure_names") == measure, F.col("parsed_value"))
        totals += [
            value.alias(f"{column}_sum"),
            value.isNotNull().cast("bigint").alias(f"{column}_count"),
        ]
    return parsed_df.dropna(subset=DAY_KEY).select(*DAY_KEY, *totals)


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in totals.columns[len(DAY_KEY) :])
    )


@job
def stream_measure_pivot(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a wide table of mean measures per view, country and day from a stream of long-format rows."""
    measures_df = stream_table(spark, data_dir, "view_measures")
    return track_means(
        measures_df, target or new_run_dir(spark, "stream_measure_pivot"), every
    )
