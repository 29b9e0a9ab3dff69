"""Audits of attachment folders and recipient lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.functions.paths import base_name, extension, parent_folder, path_segment
from sparkbi.mail.outbox import (
    FOLDER_KEY,
    join_objects_by_prefix,
    get_mail_jobs,
    job_folder_prefix,
)
from sparkbi.plans.configs import REPORT_KINDS, read_configs
from sparkbi.registry import job
from sparkbi.sources.tables import read_table


def audit_folders(jobs: DataFrame, objects: DataFrame, run_start: str) -> DataFrame:
    """Count the files matched by each job's folder prefix when it has no trailing slash.

    Also counts matches from other folders and, within the job's own folder, file name collisions and stale files
    last updated before ``run_start``.
    """
    name = F.col("object_name")
    in_job_folder = name.startswith(job_folder_prefix())
    counts = {
        "listed_count": F.count("*"),
        "foreign_count": F.count_if(~in_job_folder),
        "clash_count": F.count_if(in_job_folder)
        - F.count_distinct(F.when(in_job_folder, base_name(name))),
        "stale_count": F.count_if(
            in_job_folder
            & (F.col("updated_at") < F.lit(run_start).cast("timestamp_ntz"))
        ),
    }
    folder_stats = (
        join_objects_by_prefix(
            jobs.select(*FOLDER_KEY).distinct(), objects, F.col("bucket_folder")
        )
        .groupBy(*FOLDER_KEY)
        .agg(*(count.alias(column) for column, count in counts.items()))
    )
    return (
        jobs.join(folder_stats, list(FOLDER_KEY), "left")
        .select("file_path", *counts)
        .fillna(0)
    )


def summarize_subscriptions(configs: DataFrame) -> DataFrame:
    """Return the report jobs and entry count for each recipient address, after trimming and lowercasing."""
    return (
        configs.where(F.col("job_kind").isin(*REPORT_KINDS))
        .select("file_path", F.explode("emails").alias("entry"))
        .groupBy(F.lower(F.trim("entry")).alias("recipient"))
        .agg(
            F.sort_array(F.collect_set("file_path")).alias("job_files"),
            F.count("*").alias("entry_count"),
        )
        .where(F.col("recipient") != "")
    )


def parse_object_names(objects: DataFrame) -> DataFrame:
    """Extract each object's folder, file name, extension and fifth path segment (the level that holds attachments)."""
    name = F.col("object_name")
    return objects.select(
        "bucket_name",
        name,
        parent_folder(name).alias("folder"),
        base_name(name).alias("file_name"),
        extension(base_name(name)).alias("extension"),
        path_segment(name, 5).alias("fifth_piece"),
    )


@job
def mail_folder_audit(
    spark: SparkSession, data_dir: str, run_start: str = "2022-09-18 00:00:00"
) -> DataFrame:
    """Report what a naive prefix listing would attach: files from other folders, duplicate names and stale files."""
    jobs = get_mail_jobs(read_configs(spark, data_dir))
    return audit_folders(jobs, read_table(spark, data_dir, "bucket_objects"), run_start)


@job
def recipient_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the report jobs that each email address is subscribed to."""
    return summarize_subscriptions(read_configs(spark, data_dir))


@job
def object_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog the object store: split every object name into folder, file name and extension."""
    return parse_object_names(read_table(spark, data_dir, "bucket_objects"))
