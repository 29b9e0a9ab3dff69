"""Export one extract of the settlement lines per dashboard job, using the job's filter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.functions.csv_text import csv_header, struct_to_csv
from sparkbi.functions.names import named, columns_to_struct
from sparkbi.functions.paths import concat_path
from sparkbi.operators.matching import RuleIndex, get_referenced_columns
from sparkbi.plans.configs import read_configs, format_recipients
from sparkbi.registry import job
from sparkbi.sinks.files import write_files
from sparkbi.sinks.manifests import save_manifest, with_write_results
from sparkbi.sources.tables import read_table
from sparkbi.workspace import materialize, new_run_dir


def get_configured_segments(configs: DataFrame) -> DataFrame:
    """Return one segment per dashboard job whose CSV filter is an object.

    Output files are named after the config because jobs may share a folder.
    """
    config_name = F.regexp_replace("file_path", r"\.json\z", "")
    return configs.where(
        "job_kind = 'dashboard' AND csv_filter_form = 'object'"
    ).select(
        "file_path",
        "bucket_folder",
        format_recipients().alias("recipients"),
        F.col("csv_filter").alias("filters"),
        concat_path("segments/", config_name, ".csv").alias("path"),
    )


def export_segments(
    segments: DataFrame, lines: DataFrame, target: str, partner_col: str = "partner_key"
) -> DataFrame:
    """Write the lines matching each segment's ``filters`` to its ``path``, then save and return the manifest."""
    segments = materialize(segments)
    columns = get_referenced_columns(lines, segments, F.col("filters.field"))
    rule_index = RuleIndex(segments.select("path", "filters"), columns)
    totals = lines.groupBy(*map(named, dict.fromkeys([*columns, partner_col]))).agg(
        F.count("*").alias("_lines")
    )
    counts = (
        rule_index.match(totals)
        .groupBy("path")
        .agg(
            F.sum("_lines").alias("row_count"),
            F.count_distinct(named(partner_col)).alias("partner_count"),
        )
    )
    manifest = materialize(
        segments.drop("filters").join(counts, "path", "left").fillna(0, counts.columns)
    )
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < parallelism:
        lines = lines.repartition(parallelism)
    # Serialize before matching, so each line is converted to CSV once even if it belongs to several segments.
    serialized = lines.select(
        *map(named, columns),
        struct_to_csv(columns_to_struct(lines.columns)).alias("line")
    )
    files = manifest.withColumn("header", F.lit(csv_header(lines.columns)))
    # Matching fans out the rows, so write them from the same tasks to avoid a shuffle.
    write_results = write_files(
        rule_index.match(serialized), files, target, shuffle=False
    )
    return save_manifest(
        with_write_results(manifest, write_results), target, "segments"
    ).select(manifest.columns)


@job
def segment_fanout_export(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    config_dir: str | None = None,
) -> DataFrame:
    """Export one CSV of settlement lines per configured segment, listing its recipients in the manifest."""
    segments = get_configured_segments(read_configs(spark, data_dir, config_dir))
    lines = read_table(spark, data_dir, "settlement_lines")
    return export_segments(
        segments, lines, target or new_run_dir(spark, "segment_fanout_export")
    ).drop("path")
