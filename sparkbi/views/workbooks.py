"""Workbook jobs that export the configured views to each job's mail folder."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.catalog.lookups import get_view_ids
from sparkbi.functions.paths import concat_path
from sparkbi.operators.joins import Lookup, join_lookup
from sparkbi.operators.numbering import add_row_numbers
from sparkbi.operators.pivot import align_values_to_layout, build_measure_layouts
from sparkbi.plans.configs import CSV_FORMATS, PDF_FORMATS, read_configs
from sparkbi.registry import job
from sparkbi.sinks.manifests import (
    WRITE_RESULT_COLUMNS,
    save_manifest,
    with_write_results,
)
from sparkbi.sources.tables import read_table
from sparkbi.views.files import write_indexed_lines, write_wide_views
from sparkbi.views.measures import collect_view_rows
from sparkbi.workspace import materialize_with_metrics, new_run_dir, run_concurrently

logger = logging.getLogger(__name__)


def resolve_configured_views(configs_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return one row per view listed in a workbook job. ``view_id`` is null unless exactly one workbook matches."""
    entries_df = configs_df.where(F.col("job_kind") == "workbook").select(
        "file_path",
        "workbook_name",
        "bucket_name",
        "bucket_folder",
        F.posexplode("views").alias("entry_no", "view"),
    )
    view_ids_df = (
        get_view_ids(catalog_df)
        .where("workbook_matches = 1")
        .select("workbook_name", "view_name", "view_id")
    )
    return (
        entries_df.select("*", "view.*")
        .drop("view")
        .join(view_ids_df, ["workbook_name", "view_name"], "left")
    )


def view_render_requests(configs_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return the views configured for PDF export: ``requested`` with a file name and path, or ``not_found``."""
    pdf_views_df = resolve_configured_views(configs_df, catalog_df).where(
        F.col("view_format").isin(*PDF_FORMATS)
    )
    return pdf_views_df.selectExpr(
        "file_path",
        "entry_no",
        "view_name",
        "view_id",
        "if(view_id IS NULL, 'not_found', 'requested') AS status",
        "if(view_id IS NULL, NULL, concat(view_name, '.pdf')) AS file_name",
        "concat(bucket_folder, '/', file_name) AS path",
    )


def export_workbooks(
    configs_df: DataFrame, catalog_df: DataFrame, long_df: DataFrame, target: str
) -> DataFrame:
    """Write the configured CSV views to ``<bucket>/<folder>/<view>.csv`` and return each entry's export status.

    Views with measures are ``pivoted`` and the rest are written ``plain``. Views that are ``not_found``, ``empty``
    or have a ``duplicate`` cell are skipped. Different views that share an output path are ``withheld``.
    """
    entries = Lookup.of(
        resolve_configured_views(configs_df, catalog_df).where(
            F.col("view_format").isin(*CSV_FORMATS)
        )
    )
    long_df = join_lookup(long_df, entries.select("view_id"), ["view_id"], "semi")
    grouped_df = collect_view_rows(long_df)
    status_df, conflict_metrics = materialize_with_metrics(
        _with_export_status(entries.rows, build_measure_layouts(grouped_df, "view_id")),
        entries=F.count_if("withheld"),
        example=F.min(F.when(F.col("withheld"), F.col("location"))),
    )
    if conflict_metrics["entries"]:
        logger.warning(
            "%(entries)d views are withheld, as others claim their file too. One is %(example)s",
            conflict_metrics,
        )
    files = Lookup.of(
        status_df.where("path IS NOT NULL AND NOT withheld")
        .selectExpr("location AS path", "view_id", "status", "measures", "row_count")
        .distinct()
    )
    pivoted_files = files.where("status = 'pivoted'")
    plain_files = files.where("status = 'plain'")

    def write_pivoted() -> DataFrame:
        return write_wide_views(
            align_values_to_layout(grouped_df, pivoted_files, "view_id"),
            pivoted_files.rows,
            target,
        )

    def write_plain() -> DataFrame:
        plain_df = join_lookup(
            long_df, plain_files.select("view_id", "path"), ["view_id"]
        )
        indexed_df = add_row_numbers(
            plain_df, ["line_id"], within=["path"], name="row_index", start=0
        )
        return write_indexed_lines(indexed_df, plain_files.rows, target)

    write_results = DataFrame.union(*run_concurrently(write_pivoted, write_plain))
    columns = [
        "file_path",
        "entry_no",
        "view_name",
        "view_id",
        "status",
        "path",
        "row_count",
        "withheld",
        "location",
    ]
    return with_write_results(status_df.select(*columns), write_results, "location")


def _with_export_status(entries_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    status = (
        F.when(F.col("view_id").isNull(), "not_found")
        .when(F.col("line_count").isNull(), "empty")
        .when(F.size("measures") == 0, "plain")
        .when(F.col("has_repeats"), "duplicate")
        .otherwise("pivoted")
    )
    row_count = F.expr(
        "CASE status WHEN 'plain' THEN line_count WHEN 'pivoted' THEN row_count END"
    )
    path = F.concat("bucket_folder", F.lit("/"), "view_name", F.lit(".csv"))
    has_path_conflict = F.expr(
        "min(view_id) OVER (PARTITION BY location) < max(view_id) OVER (PARTITION BY location)"
    )
    return (
        entries_df.join(layouts_df, "view_id", "left")
        .withColumn("status", status)
        .withColumn("row_count", row_count)
        .withColumn("path", F.when(F.col("row_count").isNotNull(), path))
        .withColumn(
            "location", F.concat(concat_path(F.col("bucket_name"), "/"), "path")
        )
        .withColumn("withheld", F.col("path").isNotNull() & has_path_conflict)
    )


@job
def workbook_view_export(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    config_dir: str | None = None,
) -> DataFrame:
    """Run the workbook jobs: resolve each configured view, pivot it if it has measures, and write it as CSV.

    If different views share an output path, none of them is written. A warning is logged and the ``workbook_views``
    report marks them as ``withheld``.
    """
    target = target or new_run_dir(spark, "workbook_view_export")
    status_df = export_workbooks(
        read_configs(spark, data_dir, config_dir),
        read_table(spark, data_dir, "report_catalog"),
        read_table(spark, data_dir, "view_measures"),
        target,
    )
    return save_manifest(status_df, target, "workbook_views").drop(
        "withheld", "location", *WRITE_RESULT_COLUMNS
    )


@job
def workbook_pdf_requests(
    spark: SparkSession, data_dir: str, config_dir: str | None = None
) -> DataFrame:
    """List the views configured for PDF export with their id and file name, flagging those that can't be found."""
    catalog_df = read_table(spark, data_dir, "report_catalog")
    return view_render_requests(read_configs(spark, data_dir, config_dir), catalog_df)
