"""Run saved queries with filter expressions: exact values, negation, wildcards, ranges and relative dates.

Filters are parsed into a table of terms on the executors. The lines are scanned once, regardless of the number of
filters: numeric and time values are floored to the nearest term bound, which preserves every filter result, and the
lines are then pre-aggregated. Terms are evaluated only against the distinct values of their own column, giving each
value a bitmap of the tiles that reject it. A pre-aggregated row contributes to the tiles that reject none of its
values, and is aggregated into their results without being shuffled again.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkbi.functions.filter_expressions import (
    TERM_TYPE,
    FilterSyntaxError,
    to_comparable,
    parse_terms,
    matches_terms,
)
from sparkbi.functions.json_text import json_literal
from sparkbi.functions.names import named
from sparkbi.operators.columns import get_text_columns
from sparkbi.operators.joins import Lookup, join_lookup
from sparkbi.operators.numbering import add_row_numbers
from sparkbi.registry import job
from sparkbi.settings import get_shuffle_partitions
from sparkbi.sources.tables import read_table
from sparkbi.workspace import materialize

_PARSED_TILE_SCHEMA = f"""
    tile_id bigint, dimension int, problem string,
    conditions array<struct<column: int, terms: array<{TERM_TYPE}>>>
"""

# Maximum number of bounds to inline in the query plan. Above this, values aren't floored, so pre-aggregation is less
# effective.
_MOST_BOUNDS = 50_000

_MIN_VALUES = {"real": -math.inf, "whole": -(2**63)}
_SQL_TYPES = {"text": "string", "real": "double", "whole": "bigint"}


def run_expression_tiles(
    tiles: DataFrame, lines: DataFrame, now: datetime
) -> DataFrame:
    """Return each tile's aggregates per dimension value, or a single row with ``problem`` set for an invalid filter."""
    schema = StructType.fromDDL(_PARSED_TILE_SCHEMA)
    parse = partial(
        _parse_tiles,
        columns=lines.schema,
        dimensions=get_text_columns(lines),
        now=now,
        schema=schema,
    )
    parsed = materialize(
        tiles.select("tile_id", "dimension", "filters").mapInArrow(parse, schema)
    )
    numbered = add_row_numbers(
        parsed.where("problem IS NULL"), ["tile_id"], name="bit", start=0
    )
    queries = Lookup.of(
        numbered, count=F.count("*"), dimensions=F.collect_set("dimension")
    )
    conditions = queries.select("bit", F.inline("conditions"))
    dimensions = queries.metrics["dimensions"]
    filter_cols = conditions.rows.agg(F.sort_array(F.collect_set("column"))).first()[0]

    totals, kinds = _preaggregate_lines(
        lines, sorted({*dimensions, *filter_cols}), _collect_bounds(conditions.rows)
    )
    with_mask = _with_rejection_mask(
        totals, conditions, {i: kinds[i] for i in filter_cols}, queries.metrics["count"]
    )
    dimension_exprs = [
        "int(NULL), string(NULL)",
        *(f"{i}, column{i}" for i in dimensions),
    ]
    per_dimension = with_mask.selectExpr(
        f"stack({len(dimension_exprs)}, {', '.join(dimension_exprs)}) AS (dimension, dimension_value)",
        "refusals",
        "lines",
        "total",
    )
    results = (
        join_lookup(
            per_dimension, queries.select("tile_id", "dimension", "bit"), ["dimension"]
        )
        .where("bit_get(refusals[int(bit div 64)], int(bit % 64)) = 0")
        .groupBy("tile_id", "dimension_value")
        .agg(F.sum("lines").alias("line_count"), F.sum("total").alias("amount"))
    )
    invalid_tiles = parsed.where("problem IS NOT NULL").select("tile_id", "problem")
    return results.unionByName(invalid_tiles, allowMissingColumns=True)


def _parse_tiles(
    batches: Iterable[pa.RecordBatch],
    columns: StructType,
    dimensions: Sequence[str],
    now: datetime,
    schema: StructType,
) -> Iterator[pa.RecordBatch]:
    """Parse each tile's filters into terms, or record the first error. Columns are referenced by index."""

    def parse_condition(entry: dict) -> dict:
        if entry["field"] not in columns.names:
            raise FilterSyntaxError(f"{entry['field']!r} is no column")
        terms = parse_terms(columns[entry["field"]].dataType, entry["allowed"], now)
        return {"column": columns.names.index(entry["field"]), "terms": terms}

    def parse_tile(tile: dict) -> dict:
        dimension = (
            columns.names.index(tile["dimension"])
            if tile["dimension"] in dimensions
            else None
        )
        try:
            conditions = [
                parse_condition(entry)
                for entry in tile["filters"] or ()
                if entry and entry["allowed"]
            ]
        except FilterSyntaxError as error:
            return {"tile_id": tile["tile_id"], "problem": str(error)}
        return {
            "tile_id": tile["tile_id"],
            "dimension": dimension,
            "conditions": conditions,
        }

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            list(map(parse_tile, batch.to_pylist())), to_arrow_schema(schema)
        )


def _preaggregate_lines(
    lines: DataFrame, indices: list[int], bounds: list | None
) -> tuple[DataFrame, dict[int, str]]:
    """Group lines by the comparable values of the columns at ``indices``, aliased as ``column<i>``.

    Return the aggregates (``lines`` and ``total``) and a mapping from column index to value kind.
    """
    kinds, group_keys = {}, []
    for i in indices:
        kinds[i], value = to_comparable(
            named(lines.columns[i]), lines.schema[i].dataType
        )
        if kinds[i] != "text" and bounds is not None:
            value = _floor_to_bound(
                value,
                {row[kinds[i]] for row in bounds if row.column == i} - {None},
                kinds[i],
            )
        group_keys.append(value.alias(f"column{i}"))
    totals = lines.groupBy(*group_keys).agg(
        F.count("*").alias("lines"), F.sum("amount").alias("total")
    )
    return materialize(totals.where("lines > 0")), kinds


def _with_rejection_mask(
    totals: DataFrame, conditions: Lookup, kinds: dict[int, str], num_tiles: int
) -> DataFrame:
    """Add ``refusals``, a bitmap stored as an array of 64-bit words.

    A tile's ``bit`` is set if its filters reject the row's value in any of the columns in ``kinds``.
    """

    def build_bitmap(word_expr: str) -> Column:
        return F.expr(f"transform(sequence(0, {num_tiles // 64}), word -> {word_expr})")

    def build_value_struct(i: int) -> str:
        values = dict.fromkeys(_SQL_TYPES, "NULL") | {kinds[i]: f"column{i}"}
        fields = (
            f"{sql_type}({values[kind]}) AS {kind}"
            for kind, sql_type in _SQL_TYPES.items()
        )
        return f"struct({i} AS column, struct({', '.join(fields)}) AS value)"

    if not kinds:
        return totals.withColumn("refusals", build_bitmap("0L"))
    values = totals.selectExpr(
        f"inline(array({', '.join(map(build_value_struct, kinds))}))"
    ).distinct()
    # Fix the partition count: each value is tested against every term on its column, so small inputs can be expensive.
    values = values.repartition(get_shuffle_partitions(totals.sparkSession), "value")
    all_masks = Lookup.of(
        join_lookup(values, conditions, ["column"])
        .where(~matches_terms(F.col("value"), F.col("terms")))
        .groupBy("column", "value", F.expr("int(bit div 64) AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .groupBy("column", "value")
        .agg(F.expr("map_from_entries(collect_list(struct(word, bits))) AS words"))
        .withColumn("words", build_bitmap("coalesce(words[word], 0L)"))
    )
    for i, kind in kinds.items():
        masks = all_masks.where(f"column = {i}").select(
            F.expr(f"value.{kind} AS column{i}"), F.expr(f"words AS words{i}")
        )
        # Size each column separately, so low-cardinality ones are broadcast even if free text bloats the full lookup.
        totals = join_lookup(
            totals,
            masks if masks.is_small else Lookup.of(masks.rows),
            [f"column{i}"],
            "left",
        )
    return totals.withColumn(
        "refusals",
        build_bitmap(" | ".join(f"coalesce(words{i}[word], 0L)" for i in kinds)),
    )


def _collect_bounds(conditions: DataFrame) -> list | None:
    """Collect the distinct term bounds with their column indices, or return None if they exceed ``_MOST_BOUNDS``."""
    terms = conditions.select("column", F.inline("terms"))
    bounds = terms.selectExpr(
        "column",
        "stack(2, real.low, whole.low, real.high, whole.high) AS (real, whole)",
    )
    rows = bounds.distinct().take(_MOST_BOUNDS + 1)
    return rows if len(rows) <= _MOST_BOUNDS else None


def _floor_to_bound(value: Column, bounds: set, kind: str) -> Column:
    """Return the largest bound less than or equal to ``value``, using binary search."""
    bounds = sorted({_MIN_VALUES[kind], *bounds})
    steps = F.lit([2**bit for bit in reversed(range(len(bounds).bit_length()))])
    bounds_array = json_literal(bounds, f"array<{_SQL_TYPES[kind]}>")
    index = F.aggregate(
        steps,
        F.lit(0),
        lambda pos, step: F.when(
            F.get(bounds_array, pos + step) <= value, pos + step
        ).otherwise(pos),
    )
    return F.when(value.isNotNull(), F.get(bounds_array, index))


@job
def saved_query_filter_expressions(
    spark: SparkSession, data_dir: str, now: str = "2022-09-19"
) -> DataFrame:
    """Run each titled tile's saved query, parsing its filters with the full expression syntax."""
    tiles = read_table(spark, data_dir, "dashboard_tiles").where(
        F.col("title").isNotNull()
    )
    return run_expression_tiles(
        tiles,
        read_table(spark, data_dir, "settlement_lines"),
        datetime.fromisoformat(now),
    )


@job
def saved_query_expression_cases(
    spark: SparkSession, data_dir: str, now: str = "2022-09-19"
) -> DataFrame:
    """Run the standalone saved queries, which use wildcard, range and relative date filters."""
    tiles, lines = (
        read_table(spark, data_dir, name)
        for name in ("expression_tiles", "settlement_lines")
    )
    return run_expression_tiles(tiles, lines, datetime.fromisoformat(now))
