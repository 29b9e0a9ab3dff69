"""Validation of delivered file contents against the source table, at any time after the export."""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.exports.fragments import WEEKLY_LAYOUT, FragmentLayout
from sparkbi.functions.csv_text import struct_to_csv
from sparkbi.functions.names import columns_to_struct
from sparkbi.operators.columns import select_except
from sparkbi.registry import job
from sparkbi.sinks.file_names import to_storage_path
from sparkbi.sources.csv import read_raw_records
from sparkbi.sources.folders import list_files
from sparkbi.sources.tables import read_table
from sparkbi.storage import Location


def audit_contents(
    table: DataFrame, target: str, layout: FragmentLayout = WEEKLY_LAYOUT
) -> DataFrame:
    """Compare each file with its source rows and mark it ``equal``, ``different``, ``missing`` or ``unexpected``.

    A path shared by multiple fragments is ``withheld`` if no file exists there, and ``unexpected`` otherwise.
    Both sides are aggregated to a row count and a sum of record hashes per file, which avoids shuffling
    the records and makes the comparison order-independent.
    """
    spark = table.sparkSession
    root = Location(spark, target).uri
    csv_line = struct_to_csv(
        columns_to_struct(select_except(table, layout.excluded).columns)
    )
    expected_df = (
        layout.count_fragments(table, _checksum(csv_line).alias("due"))
        .groupBy("path")
        .agg(
            F.sum("row_count").alias("table_rows"),
            F.sum("due").alias("due"),
            F.count("*").alias("claims"),
        )
    )
    files_df = list_files(spark, f"{root}/{layout.folder}")
    files_df = files_df.select(
        F.concat(F.lit(f"{layout.folder}/"), "path").alias("path")
    )
    data_record = F.when(F.col("record_no") > 0, F.col("record"))
    actual_df = (
        read_raw_records(files_df, root)
        .groupBy(F.col("path").alias("stored_as"))
        .agg(
            F.count(data_record).alias("file_rows"),
            _checksum(data_record).alias("held"),
        )
    )
    status = (
        F.when(
            F.col("file_rows").isNull(), F.expr("if(claims > 1, 'withheld', 'missing')")
        )
        .when(~F.col("claims").eqNullSafe(1), "unexpected")
        .when(F.expr("due = held AND table_rows = file_rows"), "equal")
        .otherwise("different")
    )
    return (
        _with_stored_paths(expected_df, files_df, root)
        .join(actual_df, "stored_as", "full")
        .select(
            F.coalesce("path", "stored_as").alias("path"),
            "table_rows",
            "file_rows",
            status.alias("verdict"),
        )
        .fillna(0)
    )


def _checksum(record: Column) -> Column:
    return F.sum(F.when(record.isNotNull(), F.xxhash64(record).cast("decimal(20, 0)")))


def _with_stored_paths(
    paths_df: DataFrame, files_df: DataFrame, root: str
) -> DataFrame:
    """Add the storage path as ``stored_as``, preferring the directory-collision variant if that file exists."""

    def get_candidate_paths(paths: pd.Series) -> pd.Series:
        return paths.map(
            lambda path: [
                to_storage_path(path, root),
                to_storage_path(path, root, is_folder_too=True),
            ]
        )

    candidates_df = paths_df.withColumn(
        "names", F.pandas_udf(get_candidate_paths, "array<string>")("path")
    )
    joined_df = candidates_df.join(
        files_df.toDF("stored_as"), F.expr("stored_as = names[1]"), "left"
    )
    return joined_df.withColumn("stored_as", F.expr("coalesce(stored_as, names[0])"))


@job
def fragment_content_audit(
    spark: SparkSession, data_dir: str, delivered_dir: str
) -> DataFrame:
    """Read back the weekly export files and report which ones exactly match their source rows.

    ``delivered_dir`` is the export's target directory.
    """
    return audit_contents(
        read_table(spark, data_dir, "settlement_lines"), delivered_dir
    )
