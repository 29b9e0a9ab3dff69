"""Resolve names to catalog ids. Names aren't unique, so each lookup also returns a match count."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.operators.hierarchy import resolve_paths
from sparkbi.operators.numbering import add_row_numbers
from sparkbi.plans.configs import read_configs
from sparkbi.registry import job
from sparkbi.sources.tables import read_table

# The report server's page size for each item kind.
PAGE_SIZES = {"datasource": 500, "project": 100, "workbook": 300}


def get_view_ids(catalog: DataFrame) -> DataFrame:
    """Return the ids for each (workbook name, view name) pair. Duplicate names resolve to the highest id."""
    workbooks = (
        catalog.where(F.col("kind") == "workbook")
        .groupBy(F.col("item_name").alias("workbook_name"))
        .agg(
            F.max("item_id").alias("workbook_id"),
            F.count("*").alias("workbook_matches"),
        )
    )
    views = (
        catalog.where(F.col("kind") == "view")
        .groupBy(
            F.col("parent_id").alias("workbook_id"),
            F.col("item_name").alias("view_name"),
        )
        .agg(F.max("item_id").alias("view_id"), F.count("*").alias("view_matches"))
    )
    return views.join(workbooks, "workbook_id").select(
        "workbook_name",
        "view_name",
        "workbook_id",
        "view_id",
        "workbook_matches",
        "view_matches",
    )


def resolve_dashboards(configs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join each dashboard job to the lowest-id dashboard matching its requested title, ignoring case."""
    dashboards = (
        catalog.where(F.col("kind") == "dashboard")
        .groupBy(F.lower("item_name").alias("_title"))
        .agg(
            F.min("item_id").alias("dashboard_id"),
            F.min_by("item_name", "item_id").alias("dashboard_title"),
            F.count("*").alias("match_count"),
        )
    )
    jobs = configs.where(F.col("job_kind") == "dashboard").withColumn(
        "_title", F.lower("wanted_title")
    )
    return (
        jobs.join(dashboards, "_title", "left")
        .drop("_title")
        .fillna(0, ["match_count"])
    )


def get_paginated_matches(
    catalog: DataFrame, page_sizes: Mapping[str, int] = PAGE_SIZES
) -> DataFrame:
    """For each kind and name, return the last match across all pages, its page number, and the last match on page 1."""
    numbered = add_row_numbers(
        catalog.where(F.col("kind").isin(*page_sizes)), ["item_id"], within=["kind"]
    )
    page_size_map = F.map_from_arrays(
        F.lit(list(page_sizes)), F.lit(list(page_sizes.values()))
    )
    return (
        numbered.withColumn(
            "page_no",
            F.ceil(F.col("row_num") / page_size_map[F.col("kind")]).cast("int"),
        )
        .groupBy("kind", "item_name")
        .agg(
            F.max("item_id").alias("item_id"),
            F.count("*").alias("match_count"),
            F.max("page_no").alias("page_no"),
            F.max(F.when(F.col("page_no") == 1, F.col("item_id"))).alias(
                "first_page_id"
            ),
        )
    )


@job
def view_id_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each (workbook name, view name) pair to a view id."""
    return get_view_ids(read_table(spark, data_dir, "report_catalog"))


@job
def dashboard_title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each dashboard job's title to a dashboard, reporting unmatched and ambiguous titles."""
    jobs = resolve_dashboards(
        read_configs(spark, data_dir), read_table(spark, data_dir, "report_catalog")
    )
    return jobs.where(F.col("wanted_title").isNotNull()).select(
        "file_path", "wanted_title", "dashboard_id", "dashboard_title", "match_count"
    )


@job
def catalog_paged_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve names against the full catalog, alongside the result of searching only the first page."""
    return get_paginated_matches(read_table(spark, data_dir, "report_catalog"))


@job
def catalog_full_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each catalog item's full path in the project hierarchy to disambiguate duplicate names."""
    return resolve_paths(read_table(spark, data_dir, "report_catalog")).drop(
        "item_name", "parent_id"
    )
