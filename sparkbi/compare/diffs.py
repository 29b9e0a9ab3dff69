"""Diff pairs of files represented as rows of ``file_name``, ``line_no`` and ``line_text``.

Each comparison takes a ``pairs`` DataFrame with ``original_file`` and ``rerun_file`` columns. Line order is ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.compare.typed_load import REPORT_COLUMNS
from sparkbi.functions.csv_text import parse_csv_fields
from sparkbi.functions.paths import concat_path
from sparkbi.functions.text import text_before
from sparkbi.operators.joins import Lookup, join_lookup
from sparkbi.registry import job
from sparkbi.sinks.files import write_files
from sparkbi.sinks.manifests import save_manifest
from sparkbi.sources.folders import read_file_lines
from sparkbi.workspace import materialize, new_run_dir

PAIR_KEY = ("original_file", "rerun_file")

# A rerun's file name is the original name prefixed with the run timestamp.
_RERUN_TIMESTAMP_PATTERN = r"\A[0-9]{8}_[0-9]{6}-"

# Sketches of 2^13 hashes keep the standard error of the similarity estimate below 0.006.
_SKETCH_BITS = 13


def pair_reruns(lines: DataFrame) -> DataFrame:
    """Match each rerun to its original by file name."""
    file_names = materialize(
        lines.select(F.col("file_name").alias("original_file")).distinct()
    )
    file_name = F.col("original_file")
    reruns = file_names.where(file_name.rlike(_RERUN_TIMESTAMP_PATTERN)).select(
        F.regexp_replace(file_name, _RERUN_TIMESTAMP_PATTERN, "").alias(
            "original_file"
        ),
        file_name.alias("rerun_file"),
    )
    return reruns.join(file_names, "original_file", "semi")


def two_way_diff(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return all lines whose text is missing from the pair's ``other_file``, including duplicates."""
    paired = _join_pairs(lines, pairs)
    unmatched = (
        _count_line_occurrences(paired)
        .where("in_original = 0 OR in_rerun = 0")
        .select(*PAIR_KEY, "line_text")
    )
    other_file = F.when(F.col("is_rerun"), F.col("original_file")).otherwise(
        F.col("rerun_file")
    )
    return join_lookup(
        paired, Lookup.of(unmatched), [*PAIR_KEY, "line_text"], "semi"
    ).select("file_name", other_file.alias("other_file"), "line_no", "line_text")


def write_diffs(
    lines: DataFrame, pairs: DataFrame, target: str, date_marker: str = "_2022"
) -> DataFrame:
    """Write the lines missing from each file to ``diff_<file name before date_marker>.csv``, and return them.

    The diff file is empty if there are no differences. Comparisons with the same output name share one file.
    """
    diff_file = concat_path(
        "diff_", text_before(F.col("other_file"), date_marker), ".csv"
    )
    differences = materialize(
        two_way_diff(lines, pairs).withColumn("diff_file", diff_file)
    )
    paths = pairs.select(F.explode(F.array(*PAIR_KEY)).alias("other_file")).select(
        diff_file.alias("path")
    )
    content = differences.withColumnsRenamed({"diff_file": "path", "line_text": "line"})
    files = (
        paths.unionByName(content.select("path", "line_no"), allowMissingColumns=True)
        .groupBy("path")
        .agg(
            F.count("line_no").alias("row_count"),
            F.lit(None).cast("string").alias("header"),
        )
    )
    write_results = write_files(
        content,
        files,
        target,
        order_by=["file_name", "other_file", "line_no"],
        is_csv=False,
    )
    save_manifest(write_results, target, "diff_files")
    return differences


def summarize_diffs(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Classify each pair as ``same``, ``repeats_differ`` or ``different``, with line counts.

    Files that belong to no pair are reported as ``unpaired``.
    """
    original_count = F.col("in_original")
    rerun_count = F.col("in_rerun")
    status = (
        F.when(F.bool_or((original_count == 0) | (rerun_count == 0)), "different")
        .when(F.bool_or(original_count != rerun_count), "repeats_differ")
        .otherwise("same")
    )
    pair_summaries = (
        _count_line_occurrences(_join_pairs(lines, pairs))
        .groupBy(*PAIR_KEY)
        .agg(
            F.sum(original_count).alias("original_lines"),
            F.sum(rerun_count).alias("rerun_lines"),
            F.sum(F.when(rerun_count == 0, original_count).otherwise(0)).alias(
                "only_original"
            ),
            F.sum(F.when(original_count == 0, rerun_count).otherwise(0)).alias(
                "only_rerun"
            ),
            status.alias("verdict"),
        )
    )
    # An anti join would be pushed below the aggregation, shuffling every line instead of one row per file.
    unpaired = (
        lines.groupBy(F.col("file_name").alias("original_file"))
        .agg(F.count("*").alias("original_lines"), F.lit("unpaired").alias("verdict"))
        .join(
            pairs.select(F.explode(F.array(*PAIR_KEY)).alias("paired")),
            F.expr("original_file = paired"),
            "left",
        )
        .where("paired IS NULL")
        .drop("paired")
    )
    return pair_summaries.unionByName(unpaired, allowMissingColumns=True)


def find_field_diffs(
    lines: DataFrame, pairs: DataFrame, columns: Sequence[str] = tuple(REPORT_COLUMNS)
) -> DataFrame:
    """Return field-level differences for records present in both files, keyed by ``columns[0]``.

    Malformed lines are ignored. If a file has duplicate keys, the first occurrence is used.
    """
    key = columns[0]
    has_expected_field_count = F.array_size("fields") == len(columns)
    records = (
        _join_pairs(lines.where("line_no > 0"), pairs)
        .withColumn("fields", parse_csv_fields(F.col("line_text")))
        .withColumn(key, F.when(has_expected_field_count, F.get("fields", 0)))
    )
    # Skip invalid lines inside the aggregates, because a filter would parse each line a second time.
    has_key = F.col(key) != ""
    record_pairs = records.groupBy(*PAIR_KEY, key).agg(
        F.min_by(
            "fields", F.when(has_key & ~F.col("is_rerun"), F.col("line_no"))
        ).alias("original_value"),
        F.min_by("fields", F.when(has_key & F.col("is_rerun"), F.col("line_no"))).alias(
            "rerun_value"
        ),
        F.lit(list(columns)).alias("column_name"),
    )
    is_changed = F.col("original_value") != F.col("rerun_value")
    fields = F.inline(F.arrays_zip("column_name", "original_value", "rerun_value"))
    return (
        record_pairs.where(is_changed).select(*PAIR_KEY, key, fields).where(is_changed)
    )


def estimate_similarity(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of each pair's lines, using a theta sketch per file to avoid shuffling lines."""
    sketch = F.theta_sketch_agg(F.xxhash64("line_text"), _SKETCH_BITS).alias("sketch")
    union_size = F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS + 1))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection_agg("sketch"))
    return (
        _join_pairs(lines.groupBy("file_name").agg(sketch), pairs)
        .groupBy(*PAIR_KEY)
        .agg(F.least(intersection_size / union_size, F.lit(1.0)).alias("similarity"))
    )


def _join_pairs(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each row to every pair containing its file, adding an ``is_rerun`` flag."""
    sides = pairs.selectExpr(
        *PAIR_KEY,
        "stack(2, original_file, false, rerun_file, true) AS (file_name, is_rerun)"
    )
    return join_lookup(df, Lookup.of(sides), ["file_name"])


def _count_line_occurrences(paired: DataFrame) -> DataFrame:
    return paired.groupBy(*PAIR_KEY, "line_text").agg(
        F.count_if(~F.col("is_rerun")).alias("in_original"),
        F.count_if("is_rerun").alias("in_rerun"),
    )


@job
def csv_two_way_diff(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Diff each report against its rerun, and write the lines present in only one of the two files.

    Reads from ``files_dir`` if given, otherwise from the ``compare`` folder of the ``file_lines`` table.
    """
    lines = read_file_lines(spark, data_dir, "compare", files_dir)
    return write_diffs(
        lines, pair_reruns(lines), target or new_run_dir(spark, "csv_two_way_diff")
    )


@job
def csv_diff_summary(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Summarize whether each report matches its rerun and how many lines differ."""
    lines = read_file_lines(spark, data_dir, "compare", files_dir)
    return summarize_diffs(lines, pair_reruns(lines))


@job
def csv_field_diff(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """List field-level differences for orders present in both a report and its rerun."""
    lines = read_file_lines(spark, data_dir, "compare", files_dir)
    return find_field_diffs(lines, pair_reruns(lines))


@job
def approx_csv_overlap(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Estimate the similarity of each report and its rerun to identify pairs that need a full diff."""
    lines = read_file_lines(spark, data_dir, "compare", files_dir)
    return estimate_similarity(lines, pair_reruns(lines))
