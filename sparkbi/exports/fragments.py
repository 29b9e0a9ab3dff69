"""Weekly export of one CSV per partner and week, with file paths derived from column values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.functions.csv_text import csv_header
from sparkbi.functions.names import named, columns_to_struct
from sparkbi.functions.paths import concat_path
from sparkbi.operators.columns import select_except
from sparkbi.operators.joins import with_group_size
from sparkbi.readiness.polls import TableName, is_loaded
from sparkbi.registry import job
from sparkbi.sinks.files import write_files
from sparkbi.sinks.manifests import save_manifest, with_write_results
from sparkbi.sources.folders import list_objects
from sparkbi.sources.tables import read_table
from sparkbi.sources.warehouse import read_source
from sparkbi.workspace import materialize, new_run_dir

PARTNER_BUCKET = "partner-drop"
SETTLEMENT_TABLE = "core-prod.outbound.settlement_lines"


@dataclass(frozen=True)
class FragmentLayout:
    """An export's partition columns, file path layout (``<folder>/<week>/<name>``) and excluded columns."""

    fragment: str = "partner_key"
    week: str = "week_file"
    name: str = "send_file_name"
    excluded: Sequence[str] = ("partner_key", "week_file", "send_file_name")
    folder: str = "exports/weekly"

    def path(self) -> Column:
        return concat_path(f"{self.folder}/", named(self.week), "/", named(self.name))

    def count_fragments(self, table: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Return one row per fragment with its ``path``, ``row_count`` and any ``extra_aggs``."""
        keys = dict.fromkeys([self.fragment, self.week, self.name])
        counts_df = table.groupBy(*map(named, keys)).agg(
            F.count("*").alias("row_count"), *extra_aggs
        )
        return counts_df.select(
            *map(named, keys),
            self.path().alias("path"),
            *counts_df.columns[len(keys) :],
        )


WEEKLY_LAYOUT = FragmentLayout()


def with_collision_status(fragments_df: DataFrame) -> DataFrame:
    """Add a ``status`` column, marking fragments that share a path as ``collision`` so no file mixes partners."""
    status = F.when(F.col("_sharing") > 1, "collision").otherwise("written")
    return (
        with_group_size(fragments_df, ["path"], "_sharing")
        .withColumn("status", status)
        .drop("_sharing")
    )


def export_fragments(
    table: DataFrame, target: str, layout: FragmentLayout = WEEKLY_LAYOUT
) -> DataFrame:
    """Write every fragment with a unique path, verify the files, then save and return the manifest."""
    lines_df, header = _render_csv(table, layout)
    manifest_df = with_collision_status(layout.count_fragments(table))
    write_results_df = write_files(
        lines_df,
        manifest_df.where("status = 'written'").withColumn("header", header),
        target,
    )
    return save_manifest(
        with_write_results(manifest_df, write_results_df), target, "manifest"
    ).select(*map(named, manifest_df.columns))


def resume_fragments(
    table: DataFrame,
    delivered_df: DataFrame,
    target: str,
    layout: FragmentLayout = WEEKLY_LAYOUT,
    loaded_at: str = "loaded_at",
) -> DataFrame:
    """Write and return the fragments whose object in ``delivered_df`` is missing, empty or stale."""
    lines_df, header = _render_csv(table, layout)
    fragments_df = layout.count_fragments(
        table, F.max(named(loaded_at)).alias("last_loaded_at")
    )
    reason = (
        F.when(F.col("size_bytes").isNull(), "missing")
        .when(F.col("size_bytes") == 0, "empty")
        .when(F.col("updated_at") < F.col("last_loaded_at"), "stale")
    )
    pending_df = materialize(
        with_collision_status(fragments_df)
        .where("status = 'written'")
        .join(
            delivered_df.selectExpr("object_name AS path", "size_bytes", "updated_at"),
            "path",
            "left",
        )
        .select("path", named(layout.fragment), reason.alias("reason"), "row_count")
        .where(F.col("reason").isNotNull())
    )
    write_files(lines_df, pending_df.withColumn("header", header), target)
    return pending_df


def select_fragment(
    table: DataFrame, column: str, value: object, excluded: Sequence[str]
) -> DataFrame:
    """Return one fragment's rows without the excluded columns. ``value`` may be of any type, or null."""
    return select_except(table.where(named(column).eqNullSafe(value)), excluded)


def _render_csv(table: DataFrame, layout: FragmentLayout) -> tuple[DataFrame, Column]:
    output_cols = select_except(table, layout.excluded).columns
    return table.select(
        layout.path().alias("path"), columns_to_struct(output_cols).alias("line")
    ), F.lit(csv_header(output_cols))


@job
def fragment_export(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    table: str = SETTLEMENT_TABLE,
    fragment: str = WEEKLY_LAYOUT.fragment,
    week: str = WEEKLY_LAYOUT.week,
    name: str = WEEKLY_LAYOUT.name,
    excluded: Sequence[str] = WEEKLY_LAYOUT.excluded,
    folder: str = WEEKLY_LAYOUT.folder,
) -> DataFrame:
    """Export the table as one CSV per partner and week, and return the manifest.

    If the table isn't loaded yet, nothing is written and the manifest is empty.
    """
    source = TableName.parse(table)
    source_df = read_source(spark, data_dir, source)
    layout = FragmentLayout(fragment, week, name, excluded, folder)
    if not is_loaded(read_table(spark, data_dir, "status_polls"), source):
        return with_collision_status(layout.count_fragments(source_df.limit(0)))
    return export_fragments(
        source_df, target or new_run_dir(spark, "fragment_export"), layout
    )


@job
def fragment_export_resume(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    bucket: str | None = PARTNER_BUCKET,
    table: str = SETTLEMENT_TABLE,
    fragment: str = WEEKLY_LAYOUT.fragment,
    week: str = WEEKLY_LAYOUT.week,
    name: str = WEEKLY_LAYOUT.name,
    excluded: Sequence[str] = WEEKLY_LAYOUT.excluded,
    folder: str = WEEKLY_LAYOUT.folder,
    loaded_at: str = "loaded_at",
) -> DataFrame:
    """Resume an interrupted weekly export, writing only files that are missing, empty or older than their source data.

    Existing files are looked up in ``bucket_objects`` for ``bucket``, or by listing ``target`` if there is no bucket.
    """
    target = target or new_run_dir(spark, "fragment_export_resume")
    if bucket:
        delivered_df = read_table(spark, data_dir, "bucket_objects").where(
            F.col("bucket_name") == bucket
        )
    else:
        delivered_df = list_objects(spark, target, PARTNER_BUCKET)
    source_df = read_source(spark, data_dir, TableName.parse(table))
    return resume_fragments(
        source_df,
        delivered_df,
        target,
        FragmentLayout(fragment, week, name, excluded, folder),
        loaded_at,
    )


@job
def single_fragment_rows(
    spark: SparkSession,
    data_dir: str,
    value: str | None = "chain-001",
    excluded: Sequence[str] = WEEKLY_LAYOUT.excluded,
) -> DataFrame:
    """Return one partner's settlement lines on demand, as they would appear in its export."""
    return select_fragment(
        read_table(spark, data_dir, "settlement_lines"),
        WEEKLY_LAYOUT.fragment,
        value,
        excluded,
    )
