"""Pivot long-format tables (one measure per row) to wide format (one measure per column).

Rows are always aggregated into cells before they are collected. This way, a task holds at most one value per
measure for each wide row, regardless of how many duplicates a cell has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbi.functions.names import named, quoted
from sparkbi.functions.numbers import (
    strip_number_formatting,
    parse_decimal,
    finite_or_null,
)
from sparkbi.functions.text import is_non_empty
from sparkbi.operators.columns import get_columns_except
from sparkbi.operators.joins import Lookup, join_lookup
from sparkbi.workspace import materialize_with_metrics

# Column names that the report server uses when exporting a view's measures.
MEASURE_NAMES = "Measure Names"
MEASURE_VALUES = "Measure Values"


class PivotError(ValueError):
    """Raised when a long-format table cannot be pivoted to a well-defined wide format."""


def parse_numbers(df: DataFrame, value_col: str) -> DataFrame:
    """Parse formatted numbers, adding ``parsed_value`` and an ``outcome`` of ``ok``, ``missing`` or ``bad``."""
    stripped = F.col("_bare")
    number = F.col("parsed_value")
    return (
        df.withColumn("_bare", strip_number_formatting(named(value_col).cast("string")))
        .withColumn("parsed_value", parse_decimal(stripped))
        .withColumn("parsed_value", finite_or_null(number))
        .withColumn(
            "outcome",
            F.when(number.isNotNull(), "ok")
            .when(is_non_empty(stripped), "bad")
            .otherwise("missing"),
        )
        .drop("_bare")
    )


def aggregate_measure_cells(
    df: DataFrame, keys: Sequence[str], name: str, value: str, order_col: str
) -> DataFrame:
    """Aggregate to one row per ``keys`` and ``measure``, with ``value``, ``line_count`` and ``first_line``.

    ``value`` is only meaningful when ``line_count`` is 1.
    """
    return df.groupBy(*map(quoted, keys), named(name).alias("measure")).agg(
        F.min(named(value)).alias("value"),
        F.count("*").alias("line_count"),
        F.min(named(order_col)).alias("first_line"),
    )


def collect_cells(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and collect the cells into parallel arrays, with ``line_count`` and ``has_repeats``."""
    collected = F.expr(
        "collect_list(struct(measure, value, first_line)) FILTER (WHERE measure IS NOT NULL)"
    )
    return cells.groupBy(*map(quoted, keys)).agg(
        collected["measure"].alias("cell_measures"),
        collected["value"].alias("cell_values"),
        collected["first_line"].alias("cell_lines"),
        F.sum("line_count").alias("line_count"),
        F.expr("bool_or(line_count > 1) AS has_repeats"),
    )


def value_of(measure: Column) -> Column:
    """Return a measure's value from a ``collect_cells`` row, or null if the measure is absent."""
    return F.get(
        "cell_values", F.array_position("cell_measures", measure).cast("int") - 1
    )


def build_measure_layouts(collected_df: DataFrame, table_key: str) -> DataFrame:
    """Return each table's ``measures`` in first-seen order, ``row_count``, ``line_count`` and ``has_repeats``."""
    first_cell_filter = "FILTER (WHERE coalesce(place, 0) = 0)"
    per_measure = (
        collected_df.selectExpr(
            "*", "posexplode_outer(cell_measures) AS (place, measure)"
        )
        .groupBy(table_key, "measure")
        .agg(
            F.expr("min(cell_lines[place]) AS first_line"),
            F.expr(f"count(*) {first_cell_filter} AS row_count"),
            F.expr(f"sum(line_count) {first_cell_filter} AS line_count"),
            F.expr("bool_or(has_repeats) AS has_repeats"),
        )
    )
    first_occurrences = (
        "collect_list(struct(first_line, measure)) FILTER (WHERE measure IS NOT NULL)"
    )
    return per_measure.groupBy(table_key).agg(
        F.expr(f"sort_array({first_occurrences}).measure AS measures"),
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(line_count) AS line_count"),
        F.expr("bool_or(has_repeats) AS has_repeats"),
    )


def align_values_to_layout(
    collected_df: DataFrame, layouts: Lookup, table_key: str
) -> DataFrame:
    """Join ``collect_cells`` rows to their table's layout and add ``values``, ordered to match ``measures``.

    Values are stored as an array because columns differ between tables. Tables without a layout are dropped.
    """
    joined = join_lookup(
        collected_df.drop("line_count", "has_repeats"), layouts, [table_key]
    )
    return joined.withColumn("values", F.transform("measures", value_of))


def pivot_strict(
    df: DataFrame,
    order_col: str,
    name: str = MEASURE_NAMES,
    value: str = MEASURE_VALUES,
) -> DataFrame:
    """Pivot a long-format table, with measures in first-seen order. Raise ``PivotError`` on duplicate cells.

    All columns except ``order_col``, ``name`` and ``value`` are dimensions. Rows with null dimensions are kept.
    """
    dimensions = get_columns_except(df, [order_col, name, value])
    cells, metrics = materialize_with_metrics(
        aggregate_measure_cells(df, dimensions, name, value, order_col),
        repeats=F.count_if(F.col("line_count") > 1),
    )
    if metrics["repeats"]:
        raise PivotError(f"{metrics['repeats']} cells occur more than once")
    return _pivot_cells(cells, dimensions, rank="first_line")


def pivot_mean(
    df: DataFrame, name: str = MEASURE_NAMES, value: str = MEASURE_VALUES
) -> DataFrame:
    """Pivot a long-format table of formatted numbers, averaging each cell and sorting measures by name.

    Rows with a missing value or a null dimension are dropped. Non-numeric text raises ``PivotError``.
    """
    dimensions = get_columns_except(df, [name, value])
    cells, metrics = materialize_with_metrics(
        parse_numbers(df, value)
        .groupBy(*map(quoted, dimensions), named(name).alias("measure"))
        .agg(
            F.avg("parsed_value").alias("value"),
            F.count_if(F.col("outcome") == "bad").alias("bad_count"),
        ),
        bad=F.sum("bad_count"),
    )
    if metrics["bad"]:
        raise PivotError(f"{metrics['bad']} values are no numbers")
    is_complete = " AND ".join(
        f"{quoted(column)} IS NOT NULL" for column in cells.columns
    )
    return _pivot_cells(cells.where(is_complete), dimensions, rank="measure")


def normalize_view(view: DataFrame) -> DataFrame:
    """Pivot a view freshly read from its file, or return it unchanged if it has no measure values column."""
    if MEASURE_VALUES not in view.columns:
        return view
    return pivot_strict(
        view.withColumn("_line", F.monotonically_increasing_id()), "_line"
    )


def _pivot_cells(cells: DataFrame, dimensions: Sequence[str], rank: str) -> DataFrame:
    limit = int(cells.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    ranked = (
        cells.where("measure IS NOT NULL")
        .groupBy("measure")
        .agg(F.min(rank).alias("rank"))
    )
    measures = [row.measure for row in ranked.orderBy("rank").take(limit + 1)]
    if len(measures) > limit:
        raise PivotError(
            f"More than {limit} measures; raise spark.sql.pivotMaxValues to make them all columns"
        )
    grouped = cells.groupBy(*map(quoted, dimensions)).agg(
        F.expr(
            "map_from_entries(collect_list(struct(measure, value)) FILTER (WHERE measure IS NOT NULL)) AS cells"
        )
    )
    measure_cols = (
        F.try_element_at("cells", F.lit(measure)).alias(measure) for measure in measures
    )
    return grouped.select(*map(quoted, dimensions), *measure_cols)
