"""Full-table exports and pre-export data cleaning."""

import json
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.functions.csv_text import csv_header
from sparkbi.functions.names import named, columns_to_struct
from sparkbi.functions.paths import concat_path
from sparkbi.operators.columns import drop_columns, select_except, strip_line_breaks
from sparkbi.registry import job
from sparkbi.sinks.files import write_files
from sparkbi.sinks.manifests import save_manifest
from sparkbi.sinks.tables import save_csv
from sparkbi.sources.csv import read_csv
from sparkbi.sources.tables import read_table
from sparkbi.storage import Location
from sparkbi.workspace import materialize, new_run_dir, run_concurrently


def export_named_reports(
    table: DataFrame,
    target: str,
    name: str = "folder_name",
    suffix: str = "material",
    folder: str = "exports/reports",
) -> DataFrame:
    """Write each report in a table to ``<name>/<name>_<suffix>.csv``, excluding the ``name`` column.

    Files that fail validation are skipped without blocking the others. The ``receipts`` report lists all write results.
    """
    output_cols = select_except(table, [name]).columns
    path = concat_path(
        f"{folder}/", named(name), "/", named(name), "_", named(suffix), ".csv"
    ).alias("path")
    header = F.lit(csv_header(output_cols)).alias("header")
    reports_df = materialize(
        table.groupBy(named(name), named(suffix))
        .agg(F.count("*").alias("row_count"))
        .select(named(name), named(suffix), path, header, "row_count")
    )
    files_df = reports_df.groupBy("path", "header").agg(
        F.sum("row_count").alias("row_count")
    )
    write_results_df = write_files(
        table.select(path, columns_to_struct(output_cols).alias("line")),
        files_df,
        target,
        strict=False,
    )
    save_manifest(write_results_df, target, "receipts")
    return reports_df


def export_compressed(tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write each table as a directory of gzip CSV part files, then read it back to count the records."""

    def export_table(name: str, table: DataFrame) -> DataFrame:
        spark = table.sparkSession
        path = save_csv(table, target, name, gzip=True)
        total_size_df = (
            spark.read.format("binaryFile")
            .load(path)
            .agg(F.sum("length").alias("size_bytes"))
        )
        return total_size_df.select(
            F.lit(name).alias("table_name"),
            F.lit(path.rpartition("/")[2]).alias("path"),
            F.lit(csv_header(table.columns)).alias("header"),
            F.lit(read_csv(spark, path, table.schema).count())
            .cast("bigint")
            .alias("row_count"),
            "size_bytes",
        )

    if not tables:
        raise ValueError("The list of tables is empty")
    return reduce(
        DataFrame.unionByName,
        run_concurrently(*(partial(export_table, *entry) for entry in tables.items())),
    )


@job
def named_table_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export each report as one CSV, deriving its folder and file name from its column values."""
    lines_df = read_table(spark, data_dir, "settlement_lines")
    return export_named_reports(
        lines_df, target or new_run_dir(spark, "named_table_export")
    )


@job
def gzip_table_export(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tables: Sequence[str] = ("settlement_lines", "user_attributes", "ads_extract"),
    config: str | None = None,
) -> DataFrame:
    """Export a list of tables as gzip-compressed CSV.

    ``config`` is the path to a JSON file whose ``tables`` and ``target`` keys override the arguments.
    """
    settings = json.loads(Location(spark, config).read_text()) if config else {}
    sources = {
        name: read_table(spark, data_dir, name)
        for name in settings.get("tables", tables)
    }
    return export_compressed(
        sources,
        settings.get("target") or target or new_run_dir(spark, "gzip_table_export"),
    )


@job
def csv_roundtrip(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    table: str = "settlement_lines",
) -> DataFrame:
    """Write a table as CSV and return the reloaded data, to show that special characters are preserved."""
    source_df = read_table(spark, data_dir, table)
    return read_csv(
        spark,
        save_csv(source_df, target or new_run_dir(spark, "csv_roundtrip"), table),
        source_df.schema,
    )


@job
def line_break_cleanup(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("line_id", "business_partner", "description"),
) -> DataFrame:
    """Strip tabs and line breaks from the selected settlement columns, so that a record fits on one line."""
    return strip_line_breaks(
        read_table(spark, data_dir, "settlement_lines").select(*columns)
    )


@job
def drop_listed_columns(
    spark: SparkSession,
    data_dir: str,
    table: str = "user_attributes",
    columns: Sequence[str] = ("email", "store_name", "phone", "Country"),
) -> DataFrame:
    """Drop the given columns from a table before it is shared, ignoring any that don't exist."""
    return drop_columns(read_table(spark, data_dir, table), columns)
