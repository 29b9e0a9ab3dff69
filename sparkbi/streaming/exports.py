"""Streaming version of the partner export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.exports.fragments import WEEKLY_LAYOUT, FragmentLayout
from sparkbi.functions.csv_text import csv_header
from sparkbi.functions.names import columns_to_struct
from sparkbi.functions.paths import concat_path
from sparkbi.functions.text import form_encode
from sparkbi.operators.columns import select_except
from sparkbi.registry import job
from sparkbi.sinks.files import write_files
from sparkbi.sinks.merged_table import MergedTable
from sparkbi.sources.tables import SETTLEMENT_LINES_SCHEMA, stream_table
from sparkbi.streaming.runner import with_deduplication, run_stream
from sparkbi.workspace import new_run_dir


def export_continuously(
    lines_df: DataFrame,
    target: str,
    every: str | None = None,
    layout: FragmentLayout = WEEKLY_LAYOUT,
) -> DataFrame:
    """Write deduplicated lines to ``<folder>/<fragment>/<week>/batch-<id>.csv`` and return per-folder statistics."""
    spark = lines_df.sparkSession
    partition_keys = [layout.fragment, layout.week]
    export_columns = select_except(lines_df, layout.excluded).columns

    def to_stats(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *partition_keys,
            "1L AS row_count",
            "line_id AS first_line_id",
            "line_id AS last_line_id",
        )

    def merge_stats(stats_df: DataFrame) -> DataFrame:
        return stats_df.groupBy(*partition_keys).agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_line_id").alias("first_line_id"),
            F.max("last_line_id").alias("last_line_id"),
        )

    stats_table = MergedTable(
        spark, f"{target}/_folders", to_stats(lines_df).schema, merge_stats
    )

    def export_batch(batch_df: DataFrame, batch_id: int) -> None:
        fragment, week = (_encode_folder_name(F.col(key)) for key in partition_keys)
        path = concat_path(
            f"{layout.folder}/", fragment, "/", week, f"/batch-{batch_id:08d}.csv"
        ).alias("path")
        files_df = merge_stats(to_stats(batch_df)).select(
            path, "row_count", F.lit(csv_header(export_columns)).alias("header")
        )
        write_files(
            batch_df.select(path, columns_to_struct(export_columns).alias("line")),
            files_df,
            target,
        )
        stats_table.upsert(batch_id, to_stats(batch_df))

    run_stream(
        lines_df,
        with_deduplication(spark, "line_id", export_batch, target),
        target,
        every,
    )
    return stats_table.read()


def _encode_folder_name(value: Column) -> Column:
    """Encode a value as a unique folder name. Parentheses are escaped, so the null and empty markers can't collide."""
    return (
        F.when(value.isNull(), "(null)")
        .when(value == "", "(empty)")
        .otherwise(form_encode(value))
    )


@job
def stream_fragment_export(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Export incoming settlement lines exactly once, partitioned into folders by partner and week."""
    lines_df = stream_table(
        spark, data_dir, "settlement_lines", SETTLEMENT_LINES_SCHEMA
    )
    return export_continuously(
        lines_df, target or new_run_dir(spark, "stream_fragment_export"), every
    )
