"""Pivot the standard measures of the long-format ``view_measures`` table and detect data that blocks a pivot."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkbi.operators.joins import Lookup, join_lookup
from sparkbi.operators.pivot import (
    collect_cells,
    aggregate_measure_cells,
    parse_numbers,
)
from sparkbi.registry import job
from sparkbi.sinks.tables import save_report
from sparkbi.sources.tables import read_table
from sparkbi.workspace import materialize, new_run_dir

DIMENSIONS = ("country", "report_date", "branch")
ROW_KEY = ("view_id", *DIMENSIONS)

# Maps each output column name to its measure name.
STANDARD_MEASURES = {
    "orders": "Orders",
    "gross_sales": "Gross Sales",
    "average_ticket": "Average Ticket",
    "fail_rate": "Fail Rate",
    "prep_minutes": "Prep Minutes",
    "rating": "Rating",
}


def collect_view_rows(long_df: DataFrame) -> DataFrame:
    """Aggregate the input into one row per view and dimensions, and materialize the result."""
    cells_df = aggregate_measure_cells(
        long_df, ROW_KEY, "measure_names", "measure_values", "line_id"
    )
    return materialize(collect_cells(cells_df, ROW_KEY))


def pivot_standard_measures(
    long_df: DataFrame, measures: Mapping[str, str] = STANDARD_MEASURES
) -> tuple[DataFrame, DataFrame]:
    """Pivot all views at once, keeping values as formatted strings.

    Returns the wide rows, and the input lines quarantined because their row key has a duplicate measure.
    """
    long_df = _drop_null_measure_names(long_df)
    name = F.col("measure_names")
    # A row's listed measures share one group. Others are grouped by name until they are checked for duplicates.
    other_measure = F.when(~name.isin(*measures.values()), name)
    measure_counts = [F.count_if(name == measure) for measure in measures.values()]
    value_exprs = {
        column: F.when(name == measure, F.col("measure_values"))
        for column, measure in measures.items()
    }
    wide_df = materialize(
        long_df.groupBy(*ROW_KEY, other_measure.alias("other"))
        .agg(
            *(F.max(value).alias(column) for column, value in value_exprs.items()),
            (F.greatest(F.count(other_measure), *measure_counts) > 1).alias(
                "ambiguous"
            ),
        )
        .groupBy(*ROW_KEY)
        .agg(*(F.max(column).alias(column) for column in [*measures, "ambiguous"]))
    )
    ambiguous_keys = Lookup.of(wide_df.where("ambiguous").select(*ROW_KEY))
    return wide_df.where("NOT ambiguous").drop("ambiguous"), join_lookup(
        long_df, ambiguous_keys, ROW_KEY, "semi"
    )


def get_measure_order(long_df: DataFrame) -> DataFrame:
    """Number each view's measures in order of first appearance."""
    column_no = F.row_number().over(
        Window.partitionBy("view_id").orderBy("first_line_id")
    )
    return (
        _drop_null_measure_names(long_df)
        .groupBy("view_id", F.col("measure_names").alias("measure_name"))
        .agg(F.min("line_id").alias("first_line_id"), F.count("*").alias("line_count"))
        .select(
            "view_id",
            "measure_name",
            column_no.alias("column_no"),
            "first_line_id",
            "line_count",
        )
    )


def find_duplicate_cells(long_df: DataFrame) -> DataFrame:
    """Find pivot cells with multiple input lines. ``value_count`` is 1 for exact duplicates, higher for conflicts."""
    return (
        _drop_null_measure_names(long_df)
        .groupBy(*ROW_KEY, "measure_names")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct(F.struct("measure_values")).alias("value_count"),
            F.min("line_id").alias("first_line_id"),
        )
        .where("line_count > 1")
    )


def _drop_null_measure_names(long_df: DataFrame) -> DataFrame:
    return long_df.where(F.col("measure_names").isNotNull())


@job
def measure_pivot_strict(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Pivot all views from long to wide. Ambiguous lines are quarantined rather than deduplicated."""
    wide_df, ambiguous_df = pivot_standard_measures(
        read_table(spark, data_dir, "view_measures")
    )
    save_report(
        ambiguous_df,
        target or new_run_dir(spark, "measure_pivot_strict"),
        "ambiguous_lines",
    )
    return wide_df


@job
def measure_column_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each view's measures in order of first appearance, which is its column order in wide format."""
    return get_measure_order(read_table(spark, data_dir, "view_measures"))


@job
def measure_pivot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cells that make a strict pivot fail, distinguishing exact duplicates from conflicting values."""
    return find_duplicate_cells(read_table(spark, data_dir, "view_measures"))


@job
def measure_value_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse formatted amounts and percentages as numbers, and flag non-numeric values."""
    long_df = read_table(spark, data_dir, "view_measures")
    return parse_numbers(long_df.select("line_id", "measure_values"), "measure_values")
