"""Maintain the merged user profile store and detect changes between daily snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.functions.json_text import to_json_record
from sparkbi.functions.text import is_non_empty
from sparkbi.operators.columns import get_columns_except
from sparkbi.operators.joins import Lookup, join_lookup
from sparkbi.registry import job
from sparkbi.sinks.merged_table import MergedTable
from sparkbi.sinks.tables import save_report
from sparkbi.sources.tables import read_table
from sparkbi.workspace import materialize, new_run_dir, run_concurrently

ATTRIBUTES = (
    "email",
    "store_name",
    "country",
    "order_count",
    "opted_in",
    "last_order_at",
)


def get_latest_records(df: DataFrame, keys: Sequence[str], **aggs: Column) -> DataFrame:
    """Return the latest record per key, by day and then ``record_id``. Columns in ``aggs`` are aggregated instead."""
    latest = F.max_by(
        F.struct(*get_columns_except(df, [*keys, *aggs])),
        F.struct("table_partition", "record_id"),
    )
    aggregated = df.groupBy(*keys).agg(
        latest.alias("_last"), *(expr.alias(name) for name, expr in aggs.items())
    )
    return aggregated.select(*keys, "_last.*", *aggs)


def merge_snapshots(users: DataFrame, target: str) -> DataFrame:
    """Upsert the daily snapshots into the ``profiles`` store, one commit per day, and return its contents.

    The store's metadata records a row count and an ID checksum for each merged day. A restart merges new days and
    fully reprocesses any day with late-arriving rows, regardless of arrival order. Each profile tracks its upsert
    count per day, so reprocessing never double-counts.
    """
    upserts = users.where(is_non_empty(F.col("external_id"))).selectExpr(
        "*", "string(table_partition) AS day"
    )
    counts = F.array(
        F.struct(F.min("table_partition").alias("day"), F.count("*").alias("upserts"))
    )
    daily_latest = get_latest_records(
        upserts, ["day", "external_id"], daily_counts=counts
    )
    store = MergedTable(
        users.sparkSession,
        f"{target}/profiles",
        daily_latest.drop("day").schema,
        _merge_profiles,
    )
    # Collects only one row per calendar day to the driver.
    daily_stats = sorted(
        upserts.groupBy("day")
        .agg(F.count("*"), F.bit_xor(F.xxhash64("record_id")))
        .collect()
    )
    if pending_days := {
        day: stats for day, *stats in daily_stats if store.notes.get(day) != stats
    }:
        store.upsert_each(
            daily_latest.where(F.col("day").isin(*pending_days)), "day", pending_days
        )
    return store.read().selectExpr(
        "* EXCEPT (daily_counts)",
        "array_min(daily_counts.day) AS first_partition",
        "aggregate(daily_counts.upserts, 0L, (total, upserts) -> total + upserts) AS upsert_count",
    )


def detect_snapshot_changes(
    users: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return the users ``added``, ``changed`` or ``removed`` in each snapshot, with their current attributes.

    Each row is mapped to its own snapshot as the current state and to the next snapshot as the previous state, so
    a single aggregation yields both states for each user.
    """
    states = users.where(is_non_empty(F.col("external_id"))).select(
        F.col("table_partition").alias("day"),
        "external_id",
        F.struct("record_id", *attributes).alias("state"),
    )
    # The collected set stays small: one date per calendar day.
    days = states.agg(F.sort_array(F.collect_set("day")).alias("days"))
    day_to_snapshots = days.select(
        "days", F.posexplode("days").alias("place", "day")
    ).select(
        "day",
        F.explode(F.slice("days", F.col("place") + 1, 2)).alias("table_partition"),
    )
    is_current = F.col("day") == F.col("table_partition")
    state = F.col("state")
    current = F.col("now")
    previous = F.col("before")
    changed_columns = F.array(
        *(
            F.when(~current[name].eqNullSafe(previous[name]), name)
            for name in attributes
        )
    )
    kind = (
        F.when(previous.isNull(), "added")
        .when(current.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        join_lookup(states, Lookup.of(day_to_snapshots), ["day"])
        .groupBy("table_partition", "external_id")
        .agg(
            F.max(F.when(is_current, state)).alias("now"),
            F.max(F.when(~is_current, state)).alias("before"),
        )
        .where(
            ~current.dropFields("record_id").eqNullSafe(
                previous.dropFields("record_id")
            )
        )
        .select(
            "table_partition",
            "external_id",
            kind.alias("change_kind"),
            F.when(kind == "changed", F.array_compact(changed_columns))
            .otherwise(F.array())
            .alias("changed_columns"),
            "now.*",
        )
    )


def _merge_profiles(profiles: DataFrame) -> DataFrame:
    """Return the latest profile per user, keeping the highest upsert count for any day merged more than once."""
    counts = F.sort_array(F.flatten(F.collect_list("daily_counts")))
    max_counts = F.expr(
        "filter(daily_counts, (count, place) -> NOT count.day <=> get(daily_counts, place + 1).day)"
    )
    return get_latest_records(
        profiles, ["external_id"], daily_counts=counts
    ).withColumn("daily_counts", max_counts)


@job
def profile_store_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the daily snapshots into a table of each user's state in the row service after all upserts.

    Rows without a key are quarantined.
    """
    target = target or new_run_dir(spark, "profile_store_upsert")
    users = read_table(spark, data_dir, "user_attributes")
    profiles, _ = run_concurrently(
        lambda: merge_snapshots(users, target),
        lambda: save_report(
            users.where(~is_non_empty(F.col("external_id"))), target, "rows_without_key"
        ),
    )
    return profiles


@job
def attribute_change_delivery(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compare consecutive snapshots and write each day's changes as JSON records ready for delivery."""
    target = target or new_run_dir(spark, "attribute_change_delivery")
    changes = materialize(
        detect_snapshot_changes(read_table(spark, data_dir, "user_attributes"))
    )
    records = changes.select("table_partition", to_json_record(changes.schema))
    records.write.mode("overwrite").partitionBy("table_partition").text(
        f"{target}/changes"
    )
    return changes.drop(*ATTRIBUTES)
