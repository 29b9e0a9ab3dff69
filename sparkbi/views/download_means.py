"""Pivot downloaded view CSVs with arbitrary dimensions by parsing and averaging their formatted numbers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.functions.json_text import json_literal
from sparkbi.operators.numbering import add_row_numbers
from sparkbi.operators.pivot import (
    align_values_to_layout,
    collect_cells,
    build_measure_layouts,
    parse_numbers,
)
from sparkbi.registry import job
from sparkbi.sources.folders import read_file_lines
from sparkbi.views.downloads import (
    ParsedDownloads,
    classify_files,
    build_wide_layouts,
    without_measures,
)
from sparkbi.workspace import materialize, new_run_dir

# Files with no configured sort columns are sorted by whichever of these columns they contain.
DEFAULT_SORT_COLUMNS = ("Country", "Date")

_IS_VALID = "outcome = 'ok' AND name != '' AND NOT array_contains(dimensions, '')"


def export_mean_views(
    lines: DataFrame, target: str, sort_by: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Write each file in wide format, ordered by its sort columns, and return one row per non-null mean.

    The remaining dimensions break ties. A file is rejected if it has a non-numeric value, has no dimensions, or is
    missing a dimension listed for it in ``sort_by``. Rows missing a value, measure name or dimension are dropped.
    Files without a measure values column are passed through with a row index prepended.
    """
    downloads = ParsedDownloads(
        lines, _with_sort_indices(classify_files(lines), sort_by)
    )
    long_df = parse_numbers(downloads.long_lines(), "printed").selectExpr(
        "*",
        f"{_IS_VALID} AS is_usable",
        "outcome = 'bad' AS is_bad",
        "concat(transform(sort_at, place -> fields[place]), dimensions) AS sort_key",
    )
    group_keys = ["file_name", "is_usable", "is_bad", "dimensions", "sort_key"]
    cells_df = long_df.groupBy(*group_keys, F.col("name").alias("measure")).agg(
        F.avg("parsed_value").alias("value"),
        F.count("*").alias("line_count"),
        F.min("line_no").alias("first_line"),
    )
    grouped_df = materialize(collect_cells(cells_df, group_keys))
    valid_df = grouped_df.where("is_usable")
    rejections_df = grouped_df.groupBy("file_name").agg(
        F.when(F.bool_or("is_bad"), "bad_value").alias("refusal")
    )
    layouts_df = rejections_df.join(
        build_measure_layouts(valid_df, "file_name"), "file_name", "left"
    )
    file_plan = downloads.plan_files(
        layouts_df.withColumn("measures", F.sort_array("measures"))
    )

    indexed_df = add_row_numbers(
        valid_df, ["sort_key"], within=["file_name"], name="row_index", start=0
    )
    wide_df = align_values_to_layout(
        indexed_df, build_wide_layouts(file_plan), "file_name"
    )
    incomplete_df = long_df.where("NOT is_usable AND NOT is_bad")
    downloads.write(
        wide_df.withColumn("values", F.col("values").cast("array<string>")),
        file_plan,
        target,
        incomplete_df,
    )
    return (
        wide_df.selectExpr("*", "posexplode(values) AS (measure_no, mean_value)")
        .where("mean_value IS NOT NULL")
        .selectExpr(
            "file_name",
            "row_index AS row_no",
            "dimensions AS dimension_values",
            "measure_no",
            "measures[measure_no] AS measure_name",
            "mean_value",
        )
    )


def _with_sort_indices(
    file_metadata_df: DataFrame, sort_by: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add each file's sort column indices as ``sort_at``. Reject pivot files that lack dimensions or a sort column."""
    dimensions = without_measures("names")
    configured_columns = F.try_element_at(
        json_literal(dict(sort_by), "map<string, array<string>>"), "file_name"
    )
    sort_columns = F.coalesce(
        configured_columns,
        F.array_intersect(F.lit(list(DEFAULT_SORT_COLUMNS)), dimensions),
    )
    classification = (
        F.when(F.col("form") != "pivot", F.col("form"))
        .when(F.size(dimensions) == 0, "no_dimensions")
        .when(
            F.size(F.array_except(sort_columns, dimensions)) > 0, "missing_sort_column"
        )
        .otherwise("pivot")
    )
    sort_indices = F.transform(
        sort_columns, lambda name: F.array_position("names", name).cast("int") - 1
    )
    return file_metadata_df.withColumns(
        {"form": classification, "sort_at": sort_indices}
    )


@job
def view_csv_mean_pivot(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_dir: str | None = None,
    sort_by: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Pivot downloaded view CSVs with arbitrary dimensions, averaging the parsed values, and write sorted output.

    Reads from ``files_dir`` if given, otherwise from the ``views`` folder of the ``file_lines`` table. ``sort_by``
    maps file names to their sort columns.
    """
    lines = read_file_lines(spark, data_dir, "views", files_dir)
    return export_mean_views(
        lines, target or new_run_dir(spark, "view_csv_mean_pivot"), sort_by or {}
    )
