import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkbi.operators import columns
from sparkbi.operators.hierarchy import resolve_paths
from sparkbi.operators.joins import Lookup, join_by_prefix, join_lookup, join_on_keys
from sparkbi.operators.matching import RuleIndex
from sparkbi.operators.numbering import add_row_numbers, split_rows
from sparkbi.operators.pivot import (
    MEASURE_NAMES,
    MEASURE_VALUES,
    PivotError,
    normalize_view,
    pivot_mean,
    pivot_strict,
)
from tests.support import NO_BROADCASTS, get_final_plan, collect_sorted, spark_settings

LONG_SCHEMA = (
    f"line int, `Zone.Area` string, `{MEASURE_NAMES}` string, `{MEASURE_VALUES}` string"
)


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCASTS], ids=["few blocks", "blocks of blocks"]
)
def test_row_numbering_per_group_handles_full_key_range(spark, settings):
    rng = random.Random(1)
    keys = list(
        {
            rng.randrange(-(2**bits), 2**bits)
            for bits in (4, 17, 33, 49, 63)
            for _ in range(200)
        }
    )
    groups = [rng.choice(["hot", "hot", "cold", None]) for _ in keys]
    group_counts, expected = Counter(), []
    for key, group in sorted(zip(keys, groups)):
        group_counts[group] += 1
        expected.append((key, group, group_counts[group]))
    with spark_settings(spark, settings):
        df = spark.createDataFrame(pa.table({"key": keys, "group": groups}))
        assert (
            collect_sorted(add_row_numbers(df, ["key"], within=["group"])) == expected
        )


def test_row_numbering_supports_string_and_composite_sort_keys(spark):
    df = spark.range(500).selectExpr("nullif(string(id % 7), '3') AS a", "-id AS b")
    assert [
        row[2] for row in collect_sorted(add_row_numbers(df, ["a", "b"], start=0))
    ] == list(range(500))


def test_row_numbering_distributes_duplicates_across_partitions(spark):
    duplicates_df = spark.range(0, 800, numPartitions=8).selectExpr(
        "if(id < 0, 'other', 'same') AS a"
    )
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_rows = collect_sorted(
            add_row_numbers(duplicates_df, ["a"]).withColumn(
                "task", F.spark_partition_id()
            )
        )
    assert [row[:2] for row in numbered_rows] == [("same", n) for n in range(1, 801)]
    assert len({row[2] for row in numbered_rows}) > 2


def test_row_numbering_avoids_single_partition_shuffle(spark):
    assert "SinglePartition" not in get_final_plan(
        split_rows(spark.range(200_000), ["id"], 10).where("id = 7 OR row_num = 1")
    )


@pytest.mark.parametrize(
    ("rows", "splits"), [(10, 3), (11, 4), (3, 5), (0, 2), (7, 1), (12, 4)]
)
def test_split_rows_matches_numpy_array_split(spark, rows, splits):
    expected = [
        (40_000 * index, index + 1, split_no, position)
        for split_no, chunk in enumerate(np.array_split(np.arange(rows), splits))
        for position, index in enumerate(chunk)
    ]
    assert (
        collect_sorted(
            split_rows(spark.range(0, 40_000 * rows, 40_000), ["id"], splits)
        )
        == expected
    )


def test_union_of_individual_splits_matches_full_result(spark):
    df = spark.range(0, 500_000, 9_999)
    combined_rows = [
        row
        for split_no in range(4)
        for row in collect_sorted(split_rows(df, ["id"], 4, only=split_no))
    ]
    assert combined_rows == collect_sorted(split_rows(df, ["id"], 4))


@pytest.mark.parametrize(("splits", "only"), [(0, None), (3, 3), (3, -1)])
def test_split_rows_rejects_invalid_arguments(spark, splits, only):
    with pytest.raises(ValueError):
        split_rows(spark.range(5), ["id"], splits, only)


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    df = spark.range(10)
    with spark_settings(spark, {**NO_BROADCASTS, "spark.sparkbi.broadcastBytes": 5000}):
        small_lookup, large_lookup = (
            Lookup.of(df.withColumn("text", F.lit("x" * width))) for width in (10, 1000)
        )
        assert "BroadcastHashJoin" in get_final_plan(
            join_lookup(df, small_lookup, ["id"])
        )
        assert "Broadcast" not in get_final_plan(join_lookup(df, large_lookup, ["id"]))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_lookup_join_distributes_skewed_keys_across_partitions(spark, how):
    skewed_df = spark.range(0, 9000, numPartitions=32).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END AS key", "id"
    )
    lookup_df = spark.range(0, 9000, 2).selectExpr(
        "nullif(id, 0) AS key", "-id AS value"
    )
    with spark_settings(
        spark, {**NO_BROADCASTS, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = join_lookup(skewed_df, Lookup.of(lookup_df), ["key"], how)
        assert collect_sorted(joined_df) == collect_sorted(
            join_on_keys(skewed_df, lookup_df, ["key"], how)
        )
        assert (
            max(Counter(joined_df.select(F.spark_partition_id()).collect()).values())
            < 2000
        )


def test_skew_join_optimization_applies_between_aggregations_on_join_key(spark):
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, NULL, id) AS key", "md5(string(id)) AS text"
    )
    counts_df = skewed_df.groupBy("key").count()
    thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with spark_settings(spark, {**NO_BROADCASTS, **thresholds}):
        aggregated_df = (
            join_on_keys(skewed_df, counts_df, ["key"], "left")
            .groupBy("key")
            .agg(F.max("text"), F.sum("count").alias("pairs"))
        )
        hot_keys_df = aggregated_df.where("pairs > 1")
        assert "skew=true" in get_final_plan(hot_keys_df)
        assert collect_sorted(hot_keys_df, "key", "pairs") == [(None, 60_000**2)]


def test_prefix_join_finds_every_prefix(spark):
    names = ["", "a", "ab", "abc", "b%", "😀x"]
    prefixes = ["", "a", "ab", "b_", "😀", "abcd", None]
    joined_df = join_by_prefix(
        spark.createDataFrame(pa.table({"name": names})),
        "name",
        spark.createDataFrame(pa.table({"p": prefixes})),
        "p",
    )
    assert collect_sorted(joined_df) == sorted(
        (name, p) for name in names for p in prefixes[:-1] if name.startswith(p)
    )


def test_rule_index_matches_brute_force_evaluation(spark):
    rng = random.Random(2)
    rows = [(n, *rng.choices(["x", "y", "", None], k=2)) for n in range(40)]
    allowlists = ["x", "y, x,x", " ,y", "", None, "z"]
    rules = [
        (n, [(rng.choice("aabbc"), rng.choice(allowlists)) for _ in range(n % 4)])
        for n in range(120)
    ]

    def matches_filter(row, field, allowed):
        return not allowed or dict(zip("nab", row)).get(field) in [
            value.strip() for value in allowed.split(",")
        ]

    index = RuleIndex(
        spark.createDataFrame(
            rules, "rule int, filters array<struct<field string, allowed string>>"
        ),
        "ab",
    )
    matched_df = index.match(spark.createDataFrame(rows, "n int, a string, b string"))
    expected = [
        (row[0], rule)
        for row in rows
        for rule, filters in rules
        if all(matches_filter(row, *f) for f in filters)
    ]
    assert collect_sorted(matched_df, "n", "rule") == expected
    assert "NestedLoop" not in get_final_plan(matched_df)


def test_resolve_paths_handles_deep_hierarchies_cycles_and_orphans(spark):
    rooted_items = [(n, "n", n - 1 if n else None) for n in range(300)]
    unrooted_items = [
        (1000, "a", 1001),
        (1001, "b", 1000),
        (1002, "c", 1001),
        (1003, "d", -1),
        (1004, "e", 1003),
    ]
    items_df = spark.createDataFrame(
        rooted_items + unrooted_items, "item_id long, item_name string, parent_id long"
    )
    assert collect_sorted(
        resolve_paths(items_df), "item_id", "state", "root_id", "depth", "path"
    ) == [
        *((n, "rooted", 0, n, "/".join("n" * (n + 1))) for n in range(300)),
        *((n, "cycle", None, None, None) for n in (1000, 1001, 1002)),
        *((n, "orphan", None, None, None) for n in (1003, 1004)),
    ]


def test_strict_pivot_keeps_null_dimensions_and_first_appearance_order(spark):
    long_df = spark.createDataFrame(
        [(3, "n", "A.1", "3"), (1, "n", "Z", "1"), (2, None, "Z", "$2")], LONG_SCHEMA
    )
    wide_df = pivot_strict(long_df, "line")
    assert wide_df.columns == ["Zone.Area", "Z", "A.1"]
    assert collect_sorted(wide_df) == [(None, "$2", None), ("n", "1", "3")]
    assert normalize_view(long_df.drop("line")).columns == ["Zone.Area", "A.1", "Z"]
    assert normalize_view(wide_df) is wide_df
    with pytest.raises(PivotError, match="more than once"):
        pivot_strict(long_df.union(long_df.where("line = 2")), "line")
    with spark_settings(spark, {"spark.sql.pivotMaxValues": 1}), pytest.raises(
        PivotError, match="pivotMaxValues"
    ):
        pivot_strict(long_df, "line")


def test_mean_pivot_matches_pandas(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["n", "s", None]),
            rng.choice("ZAM"),
            rng.choice([None, 1.5, 2000.0, 7.0]),
        )
        for _ in range(80)
    ]
    rows.append(("empty", "never", None))
    formatted_rows = [
        (0, zone, name, value and f"${value:,}") for zone, name, value in rows
    ]
    long_df = spark.createDataFrame(formatted_rows, LONG_SCHEMA).drop("line")
    expected = pd.DataFrame(rows, columns=["Zone.Area", "name", "value"]).pivot_table(
        "value", "Zone.Area", "name"
    )
    actual = pivot_mean(long_df).toPandas().set_index("Zone.Area").sort_index()
    pd.testing.assert_frame_equal(actual, expected, check_names=False)
    with pytest.raises(PivotError, match="no numbers"):
        pivot_mean(long_df.withColumn(MEASURE_VALUES, F.lit("n/a")))


def test_column_operators_match_names_exactly(spark):
    df = spark.sql("SELECT 1 AS a, 'x\\ty' AS `b.c`, 'd' AS d")
    assert columns.drop_columns(df, ["A", "b.c", "unknown"]).columns == ["a", "d"]
    assert columns.insert_after(df, "b.c", "new", F.lit("")).columns == [
        "a",
        "b.c",
        "new",
        "d",
    ]
    assert collect_sorted(columns.strip_line_breaks(df)) == [(1, "xy", "d")]
    with pytest.raises(ValueError, match="'A'"):
        columns.select_except(df, ["A"])
