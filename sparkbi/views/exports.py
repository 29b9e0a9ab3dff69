"""CSV exports for all views in the long-format measure table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.operators.joins import Lookup
from sparkbi.operators.numbering import add_row_numbers
from sparkbi.operators.pivot import (
    align_values_to_layout,
    build_measure_layouts,
    parse_numbers,
    value_of,
)
from sparkbi.registry import job
from sparkbi.sinks.manifests import save_manifest
from sparkbi.sinks.tables import save_report
from sparkbi.sources.tables import read_table
from sparkbi.views.files import (
    LINE_COLUMNS,
    view_path,
    write_indexed_lines,
    write_wide_views,
)
from sparkbi.views.measures import (
    DIMENSIONS,
    ROW_KEY,
    STANDARD_MEASURES,
    collect_view_rows,
)
from sparkbi.workspace import materialize, new_run_dir, run_concurrently


def export_strict_pivots(long_df: DataFrame, target: str) -> DataFrame:
    """Write each view in wide format and return its rows. Views with duplicate cells are rejected and reported."""
    grouped_df = collect_view_rows(long_df)
    layouts = Lookup.of(
        build_measure_layouts(grouped_df, "view_id").withColumn(
            "path", view_path("wide")
        )
    )
    valid_layouts = layouts.where("NOT has_repeats")
    wide_df = align_values_to_layout(grouped_df, valid_layouts, "view_id")
    rejected_df = (
        grouped_df.where("has_repeats")
        .groupBy("view_id")
        .agg(F.count("*").alias("ambiguous_rows"))
    )
    run_concurrently(
        lambda: save_manifest(
            write_wide_views(wide_df, valid_layouts.rows, target), target, "wide_files"
        ),
        lambda: save_report(rejected_df, target, "refused_views"),
    )
    return wide_df.selectExpr(
        *ROW_KEY, "measures AS measure_names", "values AS measure_values"
    )


def export_mean_pivots(
    long_df: DataFrame, target: str, measures: Mapping[str, str] = STANDARD_MEASURES
) -> DataFrame:
    """Write each view's mean per dimensions and measure, and return the rows with ``measures`` as columns.

    Views containing non-numeric values are rejected and reported along with those values.
    """
    means_df = materialize(_aggregate_means(long_df, list(measures.values())))
    usable_df = means_df.where("is_usable")
    valid_layouts = Lookup.of(
        means_df.selectExpr(
            "*",
            "posexplode_outer(if(is_usable, cell_measures, NULL)) AS (place, measure)",
        )
        .groupBy("view_id", "measure")
        .agg(
            F.count("bad_value").alias("bad_rows"),
            F.count_if(F.col("place") == 0).alias("row_count"),
        )
        .groupBy("view_id")
        .agg(
            F.sort_array(F.collect_list("measure")).alias("measures"),
            F.sum("row_count").alias("row_count"),
            F.sum("bad_rows").alias("bad_rows"),
        )
        .where("bad_rows = 0")
        .withColumn("path", view_path("mean"))
    )
    wide_df = align_values_to_layout(usable_df, valid_layouts, "view_id")
    rejected_groups = means_df.where("bad_value IS NOT NULL").groupBy(
        "view_id", "bad_value"
    )
    run_concurrently(
        lambda: save_manifest(
            write_wide_views(wide_df, valid_layouts.rows, target), target, "mean_files"
        ),
        lambda: save_report(
            rejected_groups.agg(F.sum("line_count").alias("line_count")),
            target,
            "refused_views",
        ),
    )
    return wide_df.select(
        *ROW_KEY,
        *(
            value_of(F.lit(measure)).alias(column)
            for column, measure in measures.items()
        ),
    )


def _aggregate_means(long_df: DataFrame, known_measures: Sequence[str]) -> DataFrame:
    """Return one row of means per view and dimensions. Unusable lines and each ``bad_value`` get separate rows.

    A row's ``known_measures`` are combined into one group before the first shuffle. Others are merged in the second.
    """
    is_usable = " AND ".join(
        f"{name} IS NOT NULL" for name in [*DIMENSIONS, "measure_names", "parsed_value"]
    )
    group_keys = [*ROW_KEY, "is_usable", "bad_value"]
    name = F.col("measure_names")

    def build_mean_cell(measure: Column) -> Column:
        return F.struct(
            measure.alias("measure"),
            F.avg(F.when(name == measure, F.col("parsed_value"))).alias("value"),
        )

    cells = F.filter(
        F.array(*map(build_mean_cell, [*map(F.lit, known_measures), F.col("other")])),
        lambda cell: cell.value.isNotNull(),
    )
    merged_cells = F.flatten(F.collect_list("cells"))
    return (
        parse_numbers(long_df, "measure_values")
        .selectExpr(
            "*",
            f"{is_usable} AS is_usable",
            "if(outcome = 'bad', measure_values, NULL) AS bad_value",
        )
        .withColumn("other", F.when(~name.isin(list(known_measures)), name))
        .groupBy(*group_keys, "other")
        .agg(cells.alias("cells"), F.count("*").alias("line_count"))
        .groupBy(*group_keys)
        .agg(
            merged_cells["measure"].alias("cell_measures"),
            merged_cells["value"].alias("cell_values"),
            F.sum("line_count").alias("line_count"),
        )
    )


def export_indexed_views(long_df: DataFrame, target: str) -> DataFrame:
    """Write each view unchanged, ordered by ``line_id`` with a leading row index, and return the indexed rows."""
    indexed_df = add_row_numbers(
        long_df, ["line_id"], within=["view_id"], name="row_index", start=0
    )
    files_df = long_df.groupBy("view_id").agg(F.count("*").alias("row_count"))
    path = view_path("views")
    write_results = write_indexed_lines(
        indexed_df.withColumn("path", path), files_df.withColumn("path", path), target
    )
    save_manifest(write_results, target, "view_files")
    return indexed_df.select("view_id", "row_index", *LINE_COLUMNS)


def export_long_table(
    long_df: DataFrame, target: str, path: str = "long.csv"
) -> DataFrame:
    """Write all rows to a single file, ordered by ``line_id`` with a leading row index."""
    indexed_df = add_row_numbers(long_df, ["line_id"], name="row_index", start=0)
    # A plain literal path would turn the join with the file plan into a nested loop join.
    indexed_df = indexed_df.withColumn("path", F.when(F.col("row_index") >= 0, path))
    files_df = long_df.agg(F.count("*").alias("row_count")).withColumn(
        "path", F.lit(path)
    )
    return write_indexed_lines(indexed_df, files_df, target, long_df.columns)


@job
def country_pivot_export(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    countries: Sequence[str] = ("Valdoria", "Costa Añil"),
) -> DataFrame:
    """Filter the views to the given countries and export them in both long and wide format."""
    target = target or new_run_dir(spark, "country_pivot_export")
    long_df = read_table(spark, data_dir, "view_measures")
    filtered_df = long_df.where(
        F.col("country").isin(list(countries)) & F.col("measure_names").isNotNull()
    )
    wide_df, _ = run_concurrently(
        lambda: export_strict_pivots(filtered_df, target),
        lambda: export_long_table(filtered_df, target),
    )
    return wide_df


@job
def view_mean_pivot_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse formatted values as numbers, pivot each view by mean, and export it as a sorted CSV."""
    long_df = read_table(spark, data_dir, "view_measures")
    return export_mean_pivots(
        long_df, target or new_run_dir(spark, "view_mean_pivot_export")
    )


@job
def view_row_index(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export every view unchanged, in line order, with a leading row index."""
    long_df = read_table(spark, data_dir, "view_measures")
    return export_indexed_views(long_df, target or new_run_dir(spark, "view_row_index"))
