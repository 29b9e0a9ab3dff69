"""Parse dashboard job filters and apply them as overrides to saved tile filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.catalog.lookups import resolve_dashboards
from sparkbi.functions.filter_maps import (
    get_filter_value,
    filtered_file_name,
    build_query_string,
)
from sparkbi.functions.text import split_on_commas
from sparkbi.plans.configs import CSV_FORMATS, PDF_FORMATS, read_configs
from sparkbi.registry import job
from sparkbi.sources.tables import read_table

# Page size for rendered dashboards, in pixels.
PDF_WIDTH = 1260
PDF_HEIGHT = 5499


def read_dashboard_jobs(
    spark: SparkSession, data_dir: str, config_dir: str | None = None
) -> DataFrame:
    """Read the dashboard job configs and resolve each title to a dashboard."""
    return resolve_dashboards(
        read_configs(spark, data_dir, config_dir),
        read_table(spark, data_dir, "report_catalog"),
    )


def join_job_tiles(jobs: DataFrame, tiles: DataFrame) -> DataFrame:
    """Join jobs whose CSV filter is an object to their dashboard's tiles. Skip untitled tiles, which have no query."""
    return jobs.where("csv_filter_form = 'object'").join(
        tiles.where(F.col("title").isNotNull()), "dashboard_id"
    )


def explode_filter_entries(configs: DataFrame) -> DataFrame:
    """Explode each dashboard job's filters into one row per entry. An unparseable filter yields a single row."""
    filters = configs.where(F.col("job_kind") == "dashboard").selectExpr(
        "file_path",
        """stack(2, 'csvFilter', csv_filter_form, csv_filter, 'pdfFilter', pdf_filter_form, pdf_filter)
           AS (filter_name, form, entries)""",
    )
    return (
        filters.where("form IS NOT NULL AND (entries IS NULL OR size(entries) > 0)")
        .select("*", F.posexplode_outer("entries").alias("place", "entry"))
        .select(
            "file_path",
            "filter_name",
            F.coalesce("place", F.lit(0)).alias("entry_no"),
            F.col("entry.field").alias("filter_key"),
            F.col("entry.allowed").alias("filter_value"),
            split_on_commas(F.col("entry.allowed")).alias("choices"),
            F.col("entries").isNotNull().alias("readable"),
        )
    )


def resolve_effective_filters(jobs: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return the saved filters of each job's tiles, with their effective values after job overrides."""
    return (
        join_job_tiles(jobs, tiles)
        .select(
            "file_path",
            "tile_id",
            "csv_filter",
            F.posexplode("filters").alias("filter_no", "saved"),
        )
        .withColumn(
            "override", get_filter_value(F.col("csv_filter"), F.col("saved.field"))
        )
        .selectExpr(
            "file_path",
            "tile_id",
            "filter_no",
            "saved.field",
            "saved.allowed AS saved_value",
            "coalesce(override, saved.allowed) AS effective_value",
            "override IS NOT NULL AS overridden",
        )
    )


def find_ignored_filters(jobs: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return job filter entries that an exported tile ignores because it has no saved filter on that field."""
    return (
        join_job_tiles(jobs.where(F.col("files_format").isin(*CSV_FORMATS)), tiles)
        .select(
            "file_path",
            "tile_id",
            F.inline("csv_filter").alias("filter_key", "filter_value"),
            "title",
            "filters",
        )
        .where("array_contains(filters.field, filter_key) IS NOT TRUE")
        .drop("filters")
    )


def render_requests(jobs: DataFrame) -> DataFrame:
    """Build the report server render request and output file name for each PDF job."""
    is_pdf_job = F.col("files_format").isin(*PDF_FORMATS) & (
        F.col("pdf_filter_form") == "object"
    )
    return jobs.where(is_pdf_job & F.col("dashboard_id").isNotNull()).select(
        "file_path",
        "dashboard_id",
        build_query_string(F.col("pdf_filter")).alias("dashboard_filters"),
        filtered_file_name(F.col("dashboard_title"), F.col("pdf_filter"), ".pdf").alias(
            "file_name"
        ),
        F.lit(PDF_WIDTH).alias("width"),
        F.lit(PDF_HEIGHT).alias("height"),
    )


@job
def filter_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dashboard job filters, given as JSON objects or quoted strings, into rows."""
    return explode_filter_entries(read_configs(spark, data_dir))


@job
def tile_filter_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each tile's effective filters after applying job overrides."""
    return resolve_effective_filters(
        read_dashboard_jobs(spark, data_dir),
        read_table(spark, data_dir, "dashboard_tiles"),
    )


@job
def unfiltered_tile_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tiles that ignore a job's filter and could expose other partners' data to its recipients."""
    return find_ignored_filters(
        read_dashboard_jobs(spark, data_dir),
        read_table(spark, data_dir, "dashboard_tiles"),
    )


@job
def pdf_render_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the render request and file name for each dashboard job with PDF output."""
    return render_requests(read_dashboard_jobs(spark, data_dir))
