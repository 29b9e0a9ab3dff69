"""Readiness checks for configured deliveries and dashboard refreshes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.operators.joins import Lookup, join_lookup
from sparkbi.plans.configs import DELIVERY_KINDS, read_configs
from sparkbi.plans.refresh import REFRESH_KEY, read_dependencies
from sparkbi.readiness.polls import (
    TABLE_KEY,
    readiness_message,
    is_ready_response,
    get_latest_table_states,
)
from sparkbi.registry import job
from sparkbi.sources.tables import read_table


def check_delivery_readiness(configs: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the latest poll time, readiness flag and status message for each delivery job with a source table."""
    jobs = (
        configs.where(F.col("job_kind").isin(*DELIVERY_KINDS))
        .select("file_path", *TABLE_KEY)
        .dropna()
    )
    return jobs.join(get_latest_table_states(polls), list(TABLE_KEY), "left").select(
        "file_path",
        F.concat_ws(".", *TABLE_KEY).alias("source_table"),
        "polled_at",
        F.coalesce("ready", F.lit(False)).alias("ready"),
        readiness_message().alias("message"),
    )


def check_refresh_readiness(dependencies: DataFrame, polls: DataFrame) -> DataFrame:
    """Count each refresh's required tables and list those that aren't ready yet."""
    required_tables = _join_dependency_states(
        dependencies, get_latest_table_states(polls).select(*TABLE_KEY, "ready")
    )
    blocking_table = F.when(F.col("blocks"), F.concat_ws(".", *TABLE_KEY))
    return (
        required_tables.groupBy(*REFRESH_KEY)
        .agg(
            F.count("*").alias("required_count"),
            F.sort_array(F.collect_list(blocking_table)).alias("waiting_for"),
        )
        .withColumn("ready", F.size("waiting_for") == 0)
    )


def find_blocking_tables(dependencies: DataFrame, polls: DataFrame) -> DataFrame:
    """For each required table that isn't ready, count the refreshes it blocks, in total and as the sole blocker."""
    states = (
        polls.withColumn("ready", is_ready_response(F.col("body")))
        .groupBy(*TABLE_KEY)
        .agg(
            F.max_by("ready", F.struct("polled_at", "poll_id")).alias("ready"),
            F.max(F.when(F.col("ready"), F.col("polled_at"))).alias("last_ready_at"),
        )
    )
    blockers = _join_dependency_states(dependencies, states).where("blocks")
    sole_blockers = (
        blockers.groupBy(*REFRESH_KEY)
        .agg(F.count("*").alias("blockers"), F.min(F.struct(*TABLE_KEY)).alias("table"))
        .where("blockers = 1")
        .select("table.*", F.lit(True).alias("is_sole"))
    )
    return (
        blockers.select(*TABLE_KEY, "last_ready_at", F.lit(False).alias("is_sole"))
        .unionByName(sole_blockers, allowMissingColumns=True)
        .groupBy(*TABLE_KEY)
        .agg(
            F.count_if(~F.col("is_sole")).alias("blocked_count"),
            F.count_if("is_sole").alias("sole_blocker_count"),
            F.max("last_ready_at").alias("last_ready_at"),
        )
    )


def _join_dependency_states(dependencies: DataFrame, states: DataFrame) -> DataFrame:
    """Join each refresh's distinct tables to their states and flag blockers, including tables never polled."""
    required_tables = (
        dependencies.withColumnRenamed("schema_name", "project")
        .select(*REFRESH_KEY, *TABLE_KEY)
        .distinct()
    )
    return join_lookup(
        required_tables, Lookup.of(states), TABLE_KEY, "left"
    ).withColumn("blocks", F.expr("ready IS NOT TRUE"))


@job
def delivery_readiness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each configured delivery's source table has finished loading, and report the reason if not."""
    return check_delivery_readiness(
        read_configs(spark, data_dir), read_table(spark, data_dir, "status_polls")
    )


@job
def refresh_readiness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all upstream tables of each dashboard refresh have finished loading."""
    return check_refresh_readiness(
        read_dependencies(spark, data_dir), read_table(spark, data_dir, "status_polls")
    )


@job
def blocked_table_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the refreshes blocked by each table that isn't ready, to prioritize which load to fix first."""
    return find_blocking_tables(
        read_dependencies(spark, data_dir), read_table(spark, data_dir, "status_polls")
    )
