"""CSV exports per billing account, with anonymised file names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkbi.functions.csv_text import csv_header
from sparkbi.functions.names import columns_to_struct
from sparkbi.functions.paths import concat_path
from sparkbi.operators.columns import select_except
from sparkbi.operators.joins import Lookup, join_lookup
from sparkbi.registry import job
from sparkbi.sinks.files import write_files
from sparkbi.sinks.manifests import save_manifest, with_write_results
from sparkbi.sources.tables import read_table
from sparkbi.workspace import new_run_dir

ACCOUNT_KEY = "billing_info_id"
NAMING_COLUMNS = ("folder_name", "anonymized_file_name")


def get_account_names(lines_df: DataFrame) -> DataFrame:
    """Return the folder and file name from each account's first line, with its distinct name counts and row count."""
    variants_df = lines_df.groupBy(ACCOUNT_KEY, *NAMING_COLUMNS).agg(
        F.min("line_id").alias("first_line_id"), F.count("*").alias("row_count")
    )
    return variants_df.groupBy(ACCOUNT_KEY).agg(
        *(F.min_by(name, "first_line_id").alias(name) for name in NAMING_COLUMNS),
        F.count_distinct("folder_name").alias("folder_count"),
        F.count_distinct("anonymized_file_name").alias("name_count"),
        F.sum("row_count").alias("row_count"),
    )


def export_accounts(
    lines_df: DataFrame,
    accounts: Sequence[int],
    target: str,
    folder: str = "exports/billing",
) -> DataFrame:
    """Write one CSV per requested account and return the exported lines with their paths.

    Accounts with colliding paths are skipped. The ``accounts`` report records the status of each requested account.
    """
    selected_df = lines_df.where(F.col(ACCOUNT_KEY).isin(list(accounts)))
    path = concat_path(
        f"{folder}/", F.col("folder_name"), "/", F.col("anonymized_file_name"), ".csv"
    )
    status = F.when(
        F.count("*").over(Window.partitionBy("path")) > 1, "withheld"
    ).otherwise("saved")
    file_lookup = Lookup.of(
        get_account_names(selected_df)
        .select(ACCOUNT_KEY, path.alias("path"), "row_count")
        .withColumn("status", status)
    )
    writable_files = file_lookup.where("status = 'saved'")
    output_df = select_except(selected_df, NAMING_COLUMNS)
    exported_df = join_lookup(
        output_df, writable_files.select(ACCOUNT_KEY, "path"), [ACCOUNT_KEY]
    ).select("path", *output_df.columns)
    write_results_df = write_files(
        exported_df.select("path", columns_to_struct(output_df.columns).alias("line")),
        writable_files.rows.withColumn("header", F.lit(csv_header(output_df.columns))),
        target,
    )
    requested_df = lines_df.sparkSession.range(1).select(
        F.explode(F.lit(sorted(set(accounts))).cast("array<bigint>")).alias(ACCOUNT_KEY)
    )
    report_df = requested_df.join(file_lookup.rows, ACCOUNT_KEY, "left").fillna(
        {"status": "without_lines", "row_count": 0}
    )
    save_manifest(with_write_results(report_df, write_results_df), target, "accounts")
    return exported_df


@job
def billing_first_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each billing account's first folder and file name, with distinct counts to expose inconsistencies."""
    return get_account_names(read_table(spark, data_dir, "settlement_lines"))


@job
def billing_allowlist_export(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    accounts: Sequence[int] = (1001, 1002, 1017),
) -> DataFrame:
    """Export one CSV of settlement lines per allowlisted billing account, using its anonymised file name."""
    lines_df = read_table(spark, data_dir, "settlement_lines")
    return export_accounts(
        lines_df, accounts, target or new_run_dir(spark, "billing_allowlist_export")
    )
