"""Manifests for the mailer, built from the job configs and a listing of the object store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.functions.paths import base_name, extension
from sparkbi.operators.joins import join_by_prefix
from sparkbi.plans.configs import REPORT_KINDS, read_configs, format_recipients
from sparkbi.registry import job
from sparkbi.sinks.tables import save_report, save_table
from sparkbi.sources.folders import read_objects
from sparkbi.workspace import materialize, new_run_dir

FOLDER_KEY = ("bucket_name", "bucket_folder")

# File types to attach, and the archive that bundles all of an email's CSV files.
MAILED_EXTENSIONS = (".csv", ".pdf", ".zip")
CSV_ARCHIVE = "CSV_files.zip"


def get_mail_jobs(configs: DataFrame) -> DataFrame:
    """Return the report jobs that have an attachment folder, with their ``emails`` and ``subject``."""
    jobs = configs.where(F.col("job_kind").isin(*REPORT_KINDS)).select(
        "file_path", *FOLDER_KEY, "emails", "subject"
    )
    return materialize(jobs).dropna(subset=FOLDER_KEY)


def join_objects_by_prefix(
    jobs: DataFrame, objects: DataFrame, prefix: Column
) -> DataFrame:
    """Join jobs to the objects in their bucket whose names start with ``prefix``, excluding folder markers."""
    files = objects.where(~F.col("object_name").endswith("/"))
    return join_by_prefix(
        files,
        "object_name",
        jobs.withColumn("prefix", prefix),
        "prefix",
        ["bucket_name"],
    )


def job_folder_prefix() -> Column:
    """Return a job's folder prefix. The trailing slash prevents ``send_1`` from also matching ``send_12``."""
    return F.concat("bucket_folder", F.lit("/"))


def plan_attachments(jobs: DataFrame, objects: DataFrame) -> DataFrame:
    """Return one row per job and file to attach, passing through ``stored_as`` if ``objects`` has that column."""
    file_name = F.col("file_name")
    attachable_files = objects.withColumn(
        "file_name", base_name(F.col("object_name"))
    ).where(extension(file_name).isin(*MAILED_EXTENSIONS))
    jobs = jobs.withColumn("recipients", format_recipients()).drop("emails")
    return join_objects_by_prefix(jobs, attachable_files, job_folder_prefix()).select(
        "file_path",
        "object_name",
        "file_name",
        F.when(file_name.endswith(".csv"), CSV_ARCHIVE)
        .otherwise(file_name)
        .alias("attachment"),
        "size_bytes",
        "recipients",
        "subject",
        *{"stored_as"}.intersection(objects.columns),
    )


def unsendable_jobs(jobs: DataFrame, attachments: DataFrame) -> DataFrame:
    """Return the jobs that have no attachments or no recipients."""
    counts = attachments.groupBy("file_path").count()
    return (
        jobs.join(counts, "file_path", "left")
        .select(
            "file_path",
            F.col("count").isNull().alias("no_files"),
            (F.trim(F.concat_ws("", "emails")) == "").alias("no_recipients"),
        )
        .where("no_files OR no_recipients")
    )


def plan_messages(jobs: DataFrame, objects: DataFrame) -> DataFrame:
    """Return one message per entry in a job's recipient list, with the job's file count and total size."""
    folder_stats = (
        join_objects_by_prefix(
            jobs.select(*FOLDER_KEY).distinct(), objects, job_folder_prefix()
        )
        .groupBy(*FOLDER_KEY)
        .agg(F.count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes"))
    )
    recipients = F.posexplode("emails").alias("entry_no", "recipient")
    return (
        jobs.join(folder_stats, list(FOLDER_KEY), "left")
        .fillna(0, ["file_count", "total_bytes"])
        .select("file_path", recipients, "subject", "file_count", "total_bytes")
    )


def store_attachments(jobs: DataFrame, objects: DataFrame, target: str) -> DataFrame:
    """Write the ``attachments`` table for the mailer and a report of jobs with no attachments or no recipients."""
    attachments = save_table(plan_attachments(jobs, objects), target, "attachments")
    save_report(unsendable_jobs(jobs, attachments), target, "unsendable_jobs")
    return attachments


@job
def mail_attachment_manifest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    storage_dir: str | None = None,
) -> DataFrame:
    """Build the manifest of files, attachment names and recipients for each report email.

    Files are listed from ``<storage_dir>/<bucket>/`` if given, otherwise from the ``bucket_objects`` table.
    """
    jobs = get_mail_jobs(read_configs(spark, data_dir))
    target = target or new_run_dir(spark, "mail_attachment_manifest")
    return store_attachments(jobs, read_objects(spark, data_dir, storage_dir), target)


@job
def mail_recipient_outbox(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    storage_dir: str | None = None,
) -> DataFrame:
    """Write the ``outbox`` table with a separate message per recipient, so that addresses stay private."""
    messages = plan_messages(
        get_mail_jobs(read_configs(spark, data_dir)),
        read_objects(spark, data_dir, storage_dir),
    )
    return save_table(
        messages, target or new_run_dir(spark, "mail_recipient_outbox"), "outbox"
    )
