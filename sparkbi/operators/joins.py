"""Skew-tolerant joins. All of them compare join keys with null-safe equality."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from sparkbi.functions.names import named, quoted
from sparkbi.settings import BROADCAST_BYTES, get_shuffle_partitions
from sparkbi.workspace import materialize_with_metrics

_ROW_OVERHEAD_BYTES = 64
_EXACT_FIXED_WIDTH_TYPES = (
    IntegralType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
_FIXED_WIDTH_TYPES = (*_EXACT_FIXED_WIDTH_TYPES, FloatType, DoubleType)

# Keys with at least this fraction of the rows are salted, so there are at most 100 hot keys.
_HOT_KEY_FRACTION = 0.01


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, materialized once along with its size estimate and metrics."""

    rows: DataFrame
    is_small: bool
    metrics: Mapping[str, Any]

    @classmethod
    def of(cls, rows: DataFrame, **metrics: Column) -> "Lookup":
        """Materialize ``rows``, computing their estimated size and the named aggregates in the same pass."""
        row_size_sql = " + ".join(
            [f"{_ROW_OVERHEAD_BYTES}L", *map(_field_size_sql, rows.schema)]
        )
        size = F.expr(f"coalesce(sum({row_size_sql}), 0)")
        materialized_df, stats = materialize_with_metrics(
            rows, size_bytes=size, **metrics
        )
        return cls(
            materialized_df,
            stats["size_bytes"] <= BROADCAST_BYTES.of(rows.sparkSession),
            stats,
        )

    def where(self, condition: Column | str) -> "Lookup":
        return replace(self, rows=self.rows.where(condition))

    def select(self, *columns: Column | str) -> "Lookup":
        return replace(self, rows=self.rows.select(*columns))


def _field_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, _FIXED_WIDTH_TYPES):
        return "8"
    return f"8 + coalesce(octet_length(cast({quoted(field.name)} AS string)), 0)"


def join_lookup(
    rows: DataFrame, lookup: Lookup, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the lookup fits the broadcast threshold, otherwise a salted shuffle join."""
    if lookup.is_small:
        return join_on_keys(rows, F.broadcast(lookup.rows), keys, how)
    return join_salted(rows, lookup.rows, keys, how)


def join_salted(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with hot keys salted across all tasks, replicating the matching rows of ``other`` for each salt.

    Hot keys are detected in a single pass over the join keys, without a shuffle.
    """
    key_hash = F.xxhash64(*map(named, keys))
    hot_hashes = (
        rows.select(key_hash.alias("hash"))
        .freqItems(["hash"], _HOT_KEY_FRACTION)
        .first()[0]
    )
    is_hot = F.array_contains(
        F.expr(f"cast(array({', '.join(map(str, hot_hashes))}) AS array<bigint>)"),
        key_hash,
    )
    num_salts = F.when(is_hot, 4 * get_shuffle_partitions(rows.sparkSession)).otherwise(
        1
    )
    # The salt is deterministic across task retries. Hashing ID and time columns spreads the rows of one partition,
    # and adding the partition ID spreads identical rows from different partitions.
    salt_columns = (
        named(field.name)
        for field in rows.schema
        if isinstance(field.dataType, _EXACT_FIXED_WIDTH_TYPES)
    )
    salted_df = rows.withColumn(
        "_salt",
        F.pmod(
            F.xxhash64(F.lit(0), *salt_columns) % num_salts + F.spark_partition_id(),
            num_salts,
        ),
    )
    replicated_df = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_on_keys(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_on_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join without duplicating the key columns.

    When neither side is broadcast, the null-safe condition gives each side a dedicated shuffle that adjacent
    operators don't reuse. Adaptive query execution needs this plan shape to split skewed partitions.
    """
    aliases = {key: f"_other_key_{position}" for position, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return rows.join(other.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def with_group_size(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Materialize ``rows`` and add each group's row count, without shuffling a whole group to one task."""
    materialized = Lookup.of(rows)
    group_sizes = materialized.rows.groupBy(*map(quoted, keys)).agg(
        F.count("*").alias(name)
    )
    return join_lookup(materialized.rows, replace(materialized, rows=group_sizes), keys)


def join_by_prefix(
    rows: DataFrame,
    text_col: str,
    prefixes: DataFrame,
    prefix_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows`` to ``prefixes`` where ``keys`` match and ``text_col`` starts with ``prefix_col``.

    The text is truncated to each distinct prefix length, which turns the prefix match into an equi-join.
    The fan-out is bounded by the length of the longest prefix.
    """
    lookup = Lookup.of(
        prefixes.where(F.col(prefix_col).isNotNull()),
        lengths=F.collect_set(F.length(prefix_col)),
    )
    candidates_df = (
        rows.withColumn(
            "_length",
            F.explode(F.lit(sorted(lookup.metrics["lengths"])).cast("array<int>")),
        )
        .where(F.col("_length") <= F.length(text_col))
        .withColumn(prefix_col, F.left(text_col, "_length"))
        .drop("_length")
    )
    return join_lookup(candidates_df, lookup, [*keys, prefix_col])
