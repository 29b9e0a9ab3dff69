"""Reports that run each operator on a data directory's full ``documents`` table and return per-document metrics.

The directory also contains ``labels`` (``doc_id``, ``quality``) and ``benchmark`` (``item_id``, ``text``).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.llm.decontamination import BenchmarkIndex, find_contamination
from sparkbi.llm.language import fit_language_model, identify_languages
from sparkbi.llm.licenses import fit_license_model, scan_licenses
from sparkbi.llm.near_duplicates import cluster_near_duplicates
from sparkbi.llm.packing import pack_documents
from sparkbi.llm.quality import (
    QUALITY_THRESHOLD,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from sparkbi.llm.repeats import remove_repeats
from sparkbi.llm.token_counts import count_tokens, read_vocabulary
from sparkbi.llm.training import held_out
from sparkbi.sources.tables import read_table


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats earlier ones in passages of 50+ bytes, with a digest of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cluster of exact and near duplicates that each document belongs to."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def token_count_report(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Report the pre-token and unigram token counts of each document."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), read_vocabulary(model_file)
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses declared in each document and the paragraphs that declare them."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licenses(docs, fit_license_model(docs))


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the ``labels`` table, excluding the held-out fold."""
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~held_out())
        .selectExpr("doc_id", "quality AS label")
    )
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score and predicted label. Use the ``held_out`` rows to evaluate the model."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"),
        train_quality_classifier(spark, data_dir),
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def packing_report(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Report each document chunk's position in the training sequences, with a checksum instead of its token ids."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_file
    ).drop("ids")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark items, with a digest of the matched item ids."""
    index = BenchmarkIndex(read_table(spark, data_dir, "benchmark"))
    return find_contamination(read_table(spark, data_dir, "documents"), index).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language. Use the ``held_out`` rows to evaluate the model."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
