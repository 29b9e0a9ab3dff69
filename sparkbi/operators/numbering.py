"""Gapless row numbers and equal splits, without sorting a table or a group in one task.

An integer key is bucketed into blocks of 16,384 consecutive values. Keys are unique, so this also bounds the rows
per block. A row's number is its rank within its block plus the row count of all preceding blocks. The table is
shuffled once, and the result depends only on the keys, so it is deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from sparkbi.functions.names import named, quoted
from sparkbi.operators.joins import Lookup
from sparkbi.workspace import materialize

_KEY_BITS = 64
_BLOCK_BITS = 14


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    name: str = "row_num",
    start: int = 1,
) -> DataFrame:
    """Number the rows of each ``within`` group by ``order_by``, which must be unique within the group."""
    ranked_df = _with_position(_assign_blocks(df, order_by, within))
    return ranked_df.select(
        *map(quoted, df.columns), (F.col("_position") + start).alias(name)
    )


def split_rows(
    df: DataFrame, order_by: Sequence[str], num_splits: int, only: int | None = None
) -> DataFrame:
    """Divide the ordered rows into contiguous, equal-sized splits, distributing any remainder over the first ones.

    Adds ``row_num`` (1-based), ``split_no`` (0-based) and ``split_position`` (0-based within the split).
    If ``only`` is set, just that split is returned, and blocks outside it are pruned before the shuffle.
    """
    if num_splits < 1:
        raise ValueError(f"The number of splits must be positive, not {num_splits}")
    if only is not None and not 0 <= only < num_splits:
        raise ValueError(f"Split {only} is outside 0 to {num_splits - 1}")
    base_size = f"(_total div {num_splits})"
    remainder = f"(_total % {num_splits})"

    def get_split_number(position: str) -> Column:
        large_split_index = f"({position}) div ({base_size} + 1)"
        small_split_index = f"({position} - {remainder}) div greatest({base_size}, 1)"
        return F.expr(f"int(greatest({large_split_index}, {small_split_index}))")

    bucketed_df = _assign_blocks(df, order_by, ())
    if only is not None:
        bucketed_df = bucketed_df.where(
            F.lit(only).between(
                get_split_number("_before"), get_split_number("_before + _size - 1")
            )
        )
    ranked_df = _with_position(bucketed_df).withColumn(
        "split_no", get_split_number("_position")
    )
    if only is not None:
        ranked_df = ranked_df.where(F.col("split_no") == only)
    return ranked_df.selectExpr(
        *map(quoted, df.columns),
        "_position + 1 AS row_num",
        "split_no",
        f"_position - split_no * {base_size} - least(split_no, {remainder}) AS split_position",
    )


def _assign_blocks(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Add ``_key``, ``_block``, the block's row offset (``_before``) and ``_size``, and the group's ``_total``."""
    block = F.struct(
        F.struct(*map(named, within)).alias("group"),
        F.shiftright("_key", _BLOCK_BITS).alias("number"),
    )
    keyed_df = _with_integer_key(df, order_by, within).withColumn("_block", block)
    blocks = keyed_df.groupBy("_block").agg(F.count("*").alias("_size"))
    return keyed_df.join(_with_block_offsets(blocks, _KEY_BITS - _BLOCK_BITS), "_block")


def _with_integer_key(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str]
) -> DataFrame:
    if len(order_by) == 1 and isinstance(df.schema[order_by[0]].dataType, IntegralType):
        return df.withColumn("_key", named(order_by[0]).cast("bigint"))
    # Use the input partition ID as a tiebreaker so that rows with equal sort keys can span range partitions.
    sorted_df = df.withColumn("_key", F.spark_partition_id()).orderBy(
        *map(named, [*within, *order_by, "_key"])
    )
    # Range partition bounds are sampled, so IDs assigned after a sort are stable only once materialized.
    return materialize(sorted_df.withColumn("_key", F.monotonically_increasing_id()))


def _with_block_offsets(blocks: DataFrame, block_number_bits: int) -> DataFrame:
    """Compute prefix sums of block sizes, recursing over parent blocks if there are too many for one task."""
    lookup = Lookup.of(blocks)
    blocks, is_small = lookup.rows, lookup.is_small
    if is_small or block_number_bits <= _BLOCK_BITS:
        offsets = blocks.selectExpr(
            "*",
            "sum(_size) OVER (PARTITION BY _block.group ORDER BY _block.number) - _size AS _before",
            "sum(_size) OVER (PARTITION BY _block.group) AS _total",
        )
        return F.broadcast(offsets) if is_small else offsets
    blocks = blocks.withColumn(
        "_parent",
        F.col("_block").withField("number", F.shiftright("_block.number", _BLOCK_BITS)),
    )
    parents = blocks.groupBy(F.col("_parent").alias("_block")).agg(
        F.sum("_size").alias("_size")
    )
    parents = _with_block_offsets(parents, block_number_bits - _BLOCK_BITS)
    return blocks.join(
        parents.selectExpr("_block AS _parent", "_before", "_total"), "_parent"
    ).selectExpr(
        "_block",
        "_size",
        "_before + sum(_size) OVER (PARTITION BY _parent ORDER BY _block.number) - _size AS _before",
        "_total",
    )


def _with_position(bucketed_df: DataFrame) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("_block").orderBy("_key"))
    return bucketed_df.withColumn("_position", F.col("_before") + rank - 1)
