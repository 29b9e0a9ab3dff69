"""Metrics and audits for past deliveries, and estimates for capacity planning."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkbi.delivery.answers import (
    IMPORT,
    USER_DAY_KEY,
    get_track_calls,
    with_success_flag,
)
from sparkbi.functions.dates import format_timestamp, shift_timestamp
from sparkbi.functions.text import is_non_empty
from sparkbi.registry import job
from sparkbi.sources.tables import read_table

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def summarize_runs(call_log: DataFrame, utc_offset: timedelta) -> DataFrame:
    """Count calls and delivered and failed users (splits for bulk imports) per service and snapshot."""
    unit_key = F.when(
        F.col("service") == IMPORT, F.col("split_no").cast("string")
    ).otherwise(F.col("user_key"))
    unit_stats = (
        with_success_flag(call_log)
        .groupBy("service", "table_partition", unit_key.alias("unit"))
        .agg(
            F.count_distinct("call_id").alias("calls"),
            F.bool_or("ok").alias("ok"),
            F.max("sent_at").alias("sent_at"),
        )
    )
    return unit_stats.groupBy("service", "table_partition").agg(
        F.sum("calls").alias("call_count"),
        F.count_if("ok").alias("delivered_count"),
        F.count_if(~F.col("ok")).alias("failed_count"),
        format_timestamp(shift_timestamp(F.max("sent_at"), utc_offset)).alias(
            "finished_local"
        ),
    )


def audit_split_coverage(users: DataFrame, call_log: DataFrame) -> DataFrame:
    """Return the users that were missed, sent unexpectedly, or sent by multiple splits on each day."""
    expected = users.where(is_non_empty(F.col("external_id"))).select(*USER_DAY_KEY)
    problem = (
        F.when(F.col("split_count") == 0, "missed")
        .when(~F.col("is_due"), "unexpected")
        .when(F.col("split_count") > 1, "doubled")
    )
    return (
        expected.unionByName(
            get_track_calls(call_log).select(*USER_DAY_KEY, "split_no"),
            allowMissingColumns=True,
        )
        .groupBy(*USER_DAY_KEY)
        .agg(
            F.bool_or(F.col("split_no").isNull()).alias("is_due"),
            F.count_distinct("split_no").alias("split_count"),
        )
        .select(*USER_DAY_KEY, problem.alias("problem"), "split_count")
        .where(F.col("problem").isNotNull())
    )


def plan_splits(call_log: DataFrame, time_limit: timedelta) -> DataFrame:
    """Compute each run's total call time, slowest split duration, and the splits needed to meet the time limit.

    Calls within a split are sequential. Calls with no response are assigned the run's maximum latency.
    """
    run_keys = ["service", "table_partition"]
    limit_ms = int(time_limit.total_seconds() * 1000)
    max_latency_ms = F.coalesce(
        F.max("longest_ms").over(Window.partitionBy(*run_keys)), F.lit(0)
    )
    return (
        call_log.select("call_id", *run_keys, "split_no", "latency_ms")
        .distinct()
        .groupBy(*run_keys, "split_no")
        .agg(
            F.coalesce(F.sum("latency_ms"), F.lit(0)).alias("answered_ms"),
            F.max("latency_ms").alias("longest_ms"),
            F.count_if(F.col("latency_ms").isNull()).alias("unanswered"),
        )
        .withColumn(
            "split_ms", F.col("answered_ms") + F.col("unanswered") * max_latency_ms
        )
        .groupBy(*run_keys)
        .agg(
            F.count("*").alias("splits_used"),
            F.sum("split_ms").alias("total_ms"),
            F.max("split_ms").alias("slowest_split_ms"),
        )
        .withColumn("fits", F.col("slowest_split_ms") <= limit_ms)
        .withColumn(
            "splits_needed", F.greatest(F.ceil(F.col("total_ms") / limit_ms), F.lit(1))
        )
    )


def estimate_latency(call_log: DataFrame) -> DataFrame:
    """Estimate median and tail latency per service and snapshot."""
    calls = (
        call_log.select("call_id", "service", "table_partition", "latency_ms")
        .where("latency_ms IS NOT NULL")
        .distinct()
    )
    quantiles = F.percentile_approx(
        "latency_ms", list(LATENCY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return calls.groupBy("service", "table_partition").agg(
        F.count("*").alias("call_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(LATENCY_QUANTILES)),
    )


def estimate_audience(users: DataFrame) -> DataFrame:
    """Return daily row counts with approximate daily and cumulative distinct user counts.

    Only one sketch per day is shuffled, and the running total is a union of those sketches.
    """
    external_id = F.when(is_non_empty(F.col("external_id")), F.col("external_id"))
    daily_sketches = users.groupBy("table_partition").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(external_id, _SKETCH_BITS).alias("sketch"),
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.orderBy("table_partition")
    )
    return daily_sketches.select(
        "table_partition",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("day_users"),
        F.hll_sketch_estimate(cumulative_sketch).alias("users_so_far"),
    )


def estimate_split_bounds(df: DataFrame, key: str, splits: int) -> DataFrame:
    """Compute key ranges of roughly equal size, with exact row counts, without sorting or shuffling the rows."""
    if splits < 1:
        raise ValueError(f"The number of splits must be positive, not {splits}")
    # The KLL sketch preserves 64-bit values; percentile_approx would round large IDs to doubles.
    sketch = F.kll_sketch_agg_bigint(key, _QUANTILE_ACCURACY * 4)
    quantiles = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit([(split + 1) / splits for split in range(splits)])
    )
    upper_bounds = df.agg(F.when(F.count(key) > 0, quantiles)).first()[0] or []
    split_no = sum(
        ((F.col(key) > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )
    all_splits = df.sparkSession.range(splits, numPartitions=1).selectExpr(
        "int(id) AS split_no"
    )
    return (
        df.select(split_no.alias("split_no"), key)
        .unionByName(all_splits, allowMissingColumns=True)
        .groupBy("split_no")
        .agg(
            F.min(key).alias("low_id"),
            F.max(key).alias("high_id"),
            F.count(key).alias("row_count"),
        )
    )


@job
def delivery_run_summary(
    spark: SparkSession, data_dir: str, utc_offset_hours: float = -3
) -> DataFrame:
    """Summarize each run for its completion notification: delivered and failed counts, and local finish time."""
    return summarize_runs(
        read_table(spark, data_dir, "delivery_log"), timedelta(hours=utc_offset_hours)
    )


@job
def split_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit past row deliveries for users that were missed, sent unexpectedly, or sent by multiple splits."""
    return audit_split_coverage(
        read_table(spark, data_dir, "user_attributes"),
        read_table(spark, data_dir, "delivery_log"),
    )


@job
def delivery_split_plan(
    spark: SparkSession, data_dir: str, time_limit_minutes: float = 60
) -> DataFrame:
    """Use logged latencies to determine whether each run's splits met the time limit and how many are needed."""
    return plan_splits(
        read_table(spark, data_dir, "delivery_log"),
        timedelta(minutes=time_limit_minutes),
    )


@job
def approx_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's median and tail latency, to help choose a split count that meets the time limit."""
    return estimate_latency(read_table(spark, data_dir, "delivery_log"))


@job
def approx_audience_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users in each daily delivery and cumulatively to date."""
    return estimate_audience(read_table(spark, data_dir, "user_attributes"))


@job
def approx_split_bounds(
    spark: SparkSession, data_dir: str, splits: int = 10
) -> DataFrame:
    """Split the user table into ID ranges of roughly equal size, for deliveries that don't need exact row numbers."""
    return estimate_split_bounds(
        read_table(spark, data_dir, "user_attributes"), "record_id", splits
    )
