"""Data quality checks that run before and after the weekly export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.exports.fragments import PARTNER_BUCKET, WEEKLY_LAYOUT, FragmentLayout
from sparkbi.functions.dates import surrounding_days, week_suffix
from sparkbi.operators.joins import with_group_size
from sparkbi.registry import job
from sparkbi.sources.tables import read_table


def find_name_conflicts(lines_df: DataFrame) -> DataFrame:
    """Find partners with multiple file names, and file names shared by multiple partners, within each week."""
    keys = ["week_file", "partner_key", "send_file_name"]
    grouped_df = lines_df.groupBy(*keys).agg(F.count("*").alias("row_count"))
    counts_df = with_group_size(
        grouped_df, ["week_file", "partner_key"], "names_of_partner"
    )
    counts_df = with_group_size(
        counts_df, ["week_file", "send_file_name"], "partners_of_name"
    )
    return counts_df.where("names_of_partner > 1 OR partners_of_name > 1").select(
        *keys, "names_of_partner", "partners_of_name", "row_count"
    )


def find_mislabelled_weeks(lines_df: DataFrame) -> DataFrame:
    """Count lines whose week label doesn't match ``loaded_at``, by partner, label and expected week suffix."""
    return (
        lines_df.groupBy(
            "partner_key",
            "week_file",
            week_suffix(F.col("loaded_at")).alias("expected_week"),
        )
        .agg(F.count("*").alias("row_count"), F.min("line_id").alias("first_line_id"))
        .withColumn("expected_week", F.col("expected_week").cast("string"))
        .where(~F.col("week_file").eqNullSafe(F.col("expected_week")))
    )


def reconcile(
    lines_df: DataFrame, objects_df: DataFrame, layout: FragmentLayout = WEEKLY_LAYOUT
) -> DataFrame:
    """Classify every expected or stored path as ``missing``, ``orphan``, ``empty`` or ``present``."""
    object_name = F.col("object_name")
    actual_df = objects_df.where(
        object_name.startswith(f"{layout.folder}/") & ~object_name.endswith("/")
    )
    expected_df = lines_df.groupBy(layout.path().alias("path")).agg(
        F.count("*").alias("row_count")
    )
    status = (
        F.when(F.col("size_bytes").isNull(), "missing")
        .when(F.col("row_count").isNull(), "orphan")
        .when(F.col("size_bytes") == 0, "empty")
        .otherwise("present")
    )
    paths_df = expected_df.join(
        actual_df.select(object_name.alias("path"), "size_bytes"), "path", "full"
    )
    return paths_df.withColumn("status", status).fillna(0, ["row_count"])


def build_load_calendar(lines_df: DataFrame) -> DataFrame:
    """Return the 14 days around each load date, with the week suffix for each day."""
    return (
        lines_df.select(F.col("loaded_at").cast("date").alias("run_date"))
        .distinct()
        .withColumn("calendar_day", F.explode(surrounding_days(F.col("run_date"))))
        .withColumn("week_suffix", week_suffix(F.col("calendar_day")))
    )


@job
def fragment_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before exporting, find partners with multiple file names and file names shared by multiple partners."""
    return find_name_conflicts(read_table(spark, data_dir, "settlement_lines"))


@job
def week_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find settlement lines that would be written to the wrong week folder."""
    return find_mislabelled_weeks(read_table(spark, data_dir, "settlement_lines"))


@job
def export_bucket_reconcile(
    spark: SparkSession, data_dir: str, bucket: str = PARTNER_BUCKET
) -> DataFrame:
    """After a delivery, reconcile the files expected from the source table with the bucket listing."""
    objects_df = read_table(spark, data_dir, "bucket_objects").where(
        F.col("bucket_name") == bucket
    )
    return reconcile(read_table(spark, data_dir, "settlement_lines"), objects_df)


@job
def week_suffix_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which week folder an early or late export would use on each day around a load."""
    return build_load_calendar(read_table(spark, data_dir, "settlement_lines"))
