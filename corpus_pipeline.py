"""Pipeline that filters, deduplicates, decontaminates and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing ``documents``,
``labels`` and ``benchmark``. All stages handle null, empty and very long texts, null and duplicate ids, empty tables
and extra columns. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.llm.decontamination import BenchmarkIndex, drop_contaminated
from sparkbi.llm.near_duplicates import drop_near_duplicates
from sparkbi.llm.packing import pack_documents
from sparkbi.llm.quality import filter_by_quality
from sparkbi.llm.repeats import deduplicate_passages
from sparkbi.llm.reports import train_quality_classifier
from sparkbi.llm.scratch import write_scratch_table
from sparkbi.sources.tables import read_table
from sparkbi.workspace import new_run_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``. Keep all documents if there are no labels."""
    return filter_by_quality(docs, train_quality_classifier(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest-id row per group. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in a lower-id document, drop documents emptied as a result, and recompute ``n_chars``."""
    deduped = deduplicate_passages(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(
        docs, BenchmarkIndex(read_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, chunk and pack documents into 2048-token sequences. An empty text yields a single EOS token."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output to ``<stage>.parquet`` in a new ``target`` directory."""
    target = target or new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_scratch_table(
            stage(spark, docs, sf_dir), f"{target}/{name}.parquet"
        )
    return docs
