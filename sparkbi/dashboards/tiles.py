"""Run the saved queries of all dashboard tiles in a single scan of the settlement lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkbi.dashboards.filters import join_job_tiles, read_dashboard_jobs
from sparkbi.functions.csv_text import array_to_csv
from sparkbi.functions.filter_maps import filtered_file_name, override_filters
from sparkbi.functions.names import named, columns_to_struct
from sparkbi.functions.paths import concat_path
from sparkbi.operators.joins import Lookup, join_lookup
from sparkbi.operators.matching import RuleIndex, get_referenced_columns
from sparkbi.plans.configs import CSV_FORMATS
from sparkbi.registry import job
from sparkbi.sinks.files import write_files
from sparkbi.sinks.manifests import save_manifest, with_write_results
from sparkbi.sinks.tables import save_report
from sparkbi.sources.tables import read_table
from sparkbi.workspace import materialize, new_run_dir, run_concurrently

QUERY_KEY = ("file_path", "tile_id")
RESULT_COLUMNS = ("dimension_value", "line_count", "amount")


def run_saved_queries(
    queries: DataFrame, lines: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count and sum the lines matching each query's ``filters``, grouped by its ``dimension``.

    Lines are pre-aggregated by the columns that the queries reference, then matched against the filters.
    """
    field_names = F.array_append(
        F.coalesce("filters.field", F.array()), F.col("dimension")
    )
    columns = get_referenced_columns(lines, queries, field_names)
    totals = lines.groupBy(*map(named, columns)).agg(
        F.count("*").alias("_lines"), F.sum("amount").alias("_amount")
    )
    rules = queries.select(
        F.struct(*keys).alias("_query"),
        F.col("dimension").alias("_dimension"),
        "filters",
    )
    candidates = (F.when(F.col("_dimension") == name, named(name)) for name in columns)
    dimension_value = F.coalesce(*candidates, F.lit(None).cast("string"))
    return (
        RuleIndex(rules, columns)
        .match(totals.where("_lines > 0"))
        .select(
            "_query.*", dimension_value.alias("dimension_value"), "_lines", "_amount"
        )
        .groupBy(*keys, "dimension_value")
        .agg(F.sum("_lines").alias("line_count"), F.sum("_amount").alias("amount"))
    )


def plan_tile_files(jobs: DataFrame, tiles: DataFrame) -> DataFrame:
    """Plan one query per CSV job and tile, with its effective ``filters``, output ``path`` and ``status``.

    Different queries with the same path are marked ``name_clash`` and none is written. If duplicate jobs request the
    same query and path, the first is marked ``written`` and the rest ``shared``.
    """
    path_window = Window.partitionBy("path")
    query_spec = F.struct("tile_id", "filters")
    status = (
        F.when(F.col("path").isNull(), "no_folder")
        .when(
            F.min(query_spec).over(path_window) != F.max(query_spec).over(path_window),
            "name_clash",
        )
        .when(F.col("file_path") != F.min("file_path").over(path_window), "shared")
        .otherwise("written")
    )
    return (
        join_job_tiles(jobs.where(F.col("files_format").isin(*CSV_FORMATS)), tiles)
        .withColumn("filters", override_filters(F.col("filters"), F.col("csv_filter")))
        .withColumn(
            "file_name", filtered_file_name(F.col("title"), F.col("csv_filter"), ".csv")
        )
        .withColumn(
            "path",
            F.concat(
                concat_path(F.col("bucket_name"), "/"),
                "bucket_folder",
                F.lit("/"),
                "file_name",
            ),
        )
        .select(
            *QUERY_KEY,
            "dimension",
            "filters",
            "file_name",
            "path",
            status.alias("status")
        )
    )


def skipped_jobs(jobs: DataFrame) -> DataFrame:
    """Return the dashboard jobs excluded from the tile export, with the reason for each."""
    reason = (
        F.when(~F.col("is_object"), "malformed")
        .when(
            ~F.coalesce("files_format", F.lit("")).isin(*CSV_FORMATS), "no_csv_wanted"
        )
        .when(~F.col("csv_filter_form").eqNullSafe("object"), "filter_is_no_object")
        .when(F.col("dashboard_id").isNull(), "dashboard_not_found")
    )
    return jobs.select("file_path", reason.alias("reason")).dropna()


def export_tiles(
    queries: DataFrame, lines: DataFrame, target: str
) -> tuple[DataFrame, DataFrame]:
    """Run planned tile queries, write each to ``<bucket>/<folder>/<file name>``, and return results and manifest."""
    results = materialize(run_saved_queries(queries, lines, QUERY_KEY))
    counts = results.groupBy(*QUERY_KEY).agg(F.count("*").alias("row_count"))
    files = Lookup.of(
        queries.drop("filters")
        .join(counts, list(QUERY_KEY), "left")
        .fillna(0, ["row_count"])
    )
    results = join_lookup(results, files, QUERY_KEY)
    header_names = F.array(
        F.coalesce("dimension", F.lit("dimension")), *map(F.lit, RESULT_COLUMNS[1:])
    )
    should_write = F.col("status") == "written"
    write_results = write_files(
        results.where(should_write).withColumn(
            "line", columns_to_struct(RESULT_COLUMNS)
        ),
        files.rows.where(should_write)
        .withColumn("names", header_names)
        .withColumn("header", array_to_csv("names")),
        target,
        order_by=["dimension_value"],
    )
    output = results.select(
        *QUERY_KEY, "dimension_value", "file_name", "line_count", "amount"
    )
    return output, with_write_results(files.rows, write_results)


@job
def dashboard_tile_export(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    config_dir: str | None = None,
) -> DataFrame:
    """Run the dashboard jobs: override each titled tile's filters, run its query and write one CSV per tile."""
    target = target or new_run_dir(spark, "dashboard_tile_export")
    jobs = materialize(read_dashboard_jobs(spark, data_dir, config_dir))
    queries = materialize(
        plan_tile_files(jobs, read_table(spark, data_dir, "dashboard_tiles"))
    )
    results, manifest = export_tiles(
        queries, read_table(spark, data_dir, "settlement_lines"), target
    )
    run_concurrently(
        lambda: save_manifest(manifest, target, "tile_files"),
        lambda: save_report(skipped_jobs(jobs), target, "skipped_jobs"),
    )
    return results
