import pytest
from pyspark.sql import functions as F

from sparkbi.llm.fingerprints import (
    fingerprint_documents,
    hash_paragraphs,
    subtract_fingerprints,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, random_text
from tests.support import collect_sorted


def compared(spark, pairs):
    df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)],
        "doc_id int, text string, new string",
    )
    return sorted(fingerprint_documents(df.coalesce(2), ["new"]).collect())


def test_peeling_recovers_exact_paragraph_diff(spark):
    shared = random_text("shared", 900, 3)
    pairs = [
        (f"{random_text('a', a, 1)}\n{shared}", f"{shared}\n{random_text(b, b, 1)}")
        for a in (0, 9, 400)
        for b in range(40)
    ]
    pairs += [
        (old, new) for _, old in EDGE_CASE_ROWS for new in (None, EDGE_CASE_ROWS[4][1])
    ]
    for row, (old, new) in zip(compared(spark, pairs), pairs, strict=True):
        old_hashes = set(hash_paragraphs(old or ""))
        new_hashes = set(hash_paragraphs(new or ""))
        assert (row.new.removed, row.new.added) == (
            sorted(old_hashes - new_hashes),
            sorted(new_hashes - old_hashes),
        )
        assert row.new.likeness == (
            len(old_hashes & new_hashes) / len(old_hashes | new_hashes)
            if old_hashes | new_hashes
            else 1
        )
        assert (row.fingerprint == row.new.fingerprint) == (old_hashes == new_hashes)


def test_table_size_scales_with_diff_size_not_text_length(spark):
    long_text = random_text("long", 5000, 1)
    small_diff, large_diff = compared(
        spark,
        [(long_text, f"{long_text}\nmore"), (long_text, random_text("other", 100, 1))],
    )
    assert small_diff.new.cells == 32 and large_diff.new.cells >= 5100
    assert subtract_fingerprints(
        small_diff.fingerprint, small_diff.new.fingerprint
    ) == ([], hash_paragraphs("more"))
    assert (
        subtract_fingerprints(large_diff.fingerprint, large_diff.new.fingerprint)
        is None
    )


def test_similarity_counts_duplicate_paragraphs_and_ignores_order(spark):
    deduplicated, reordered = compared(
        spark, [("a\na\na\nb", "a\nb"), ("a\nb", " b\r\n\na\n")]
    )
    assert (
        len(deduplicated.new.removed),
        deduplicated.new.likeness,
        reordered.new.likeness,
    ) == (2, 0.5, 1)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_preserves_all_rows_and_passthrough_columns(spark, rows):
    docs_df = documents(spark, rows).withColumn("copy", F.col("text"))
    result_df = fingerprint_documents(docs_df, ["copy"], carry=["row"])
    assert result_df.columns == ["doc_id", "row", "fingerprint", "copy"]
    assert collect_sorted(result_df, "doc_id", "row", "copy.likeness") == sort_rows(
        (doc_id, "extra", 1) for doc_id, _ in rows
    )
