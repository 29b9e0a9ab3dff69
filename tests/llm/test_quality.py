import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sparkbi.llm.quality import fit_quality_model, filter_by_quality, score_quality
from sparkbi.llm.reports import train_quality_classifier, quality_report
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, random_text
from tests.support import collect_sorted


def made_up(seed):
    """Generate clean text for even seeds and low-quality text (all caps or repeated words) for odd seeds."""
    words = random_text(seed, 60).split()
    uppercased = [f"{word.upper()}!!" for word in words]
    repeated = sorted(words[:4] * 15)
    return " ".join([words, uppercased, words, repeated][seed % 4])


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int").coalesce(1)


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, *((n, made_up(n)) for n in range(100, 300))]
    )
    edge_case_labels = [(1, 0), (2, None), (None, 1), (4, 7)]
    return fit_quality_model(
        docs,
        labels(spark, [*edge_case_labels, *((n, 1 - n % 2) for n in range(100, 301))]),
    )


def test_scores_unseen_words_by_subword_features(spark, model):
    docs = documents(spark, [(n, made_up(n)) for n in range(40)])
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted(filtered_df, "doc_id", "text", "score") == [
        (n, made_up(n), "extra") for n in range(0, 40, 2)
    ]


def test_score_uses_full_text(spark, model):
    (row,) = score_quality(
        documents(spark, [(1, f"{random_text('start', 3000)} {made_up(1) * 1000}")]),
        model,
    ).collect()
    assert row.score < 0.3


def test_edge_case_scores_are_independent_of_partitioning(spark, model):
    docs = documents(spark, EDGE_CASE_ROWS)
    single_partition, multi_partition = (
        collect_sorted(score_quality(docs.repartition(n), model)) for n in (1, 8)
    )
    assert [(doc_id,) for doc_id, _ in single_partition] == sort_rows(
        (doc_id,) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert [score for _, score in single_partition] == pytest.approx(
        [score for _, score in multi_partition]
    )
    assert dict(single_partition)[1] == pytest.approx(
        dict(single_partition)[2]
    ) and all(0 <= score <= 1 for _, score in single_partition)


def test_empty_tables(spark):
    untrained_model = fit_quality_model(documents(spark, []), labels(spark, []))
    assert collect_sorted(
        score_quality(documents(spark, [(1, "a")]), untrained_model)
    ) == [(1, 0.5)]
    assert filter_by_quality(documents(spark, []), untrained_model).collect() == []


def test_held_out_accuracy_exceeds_threshold(spark, corpus_dir, corpus):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    }
    report = quality_report(spark, corpus_dir).collect()
    assert {row.doc_id: row.held_out for row in report} == {
        n: zlib.crc32(b"%d" % n) % 5 == 0 for n in corpus
    }
    held_out_rows = [
        row for row in report if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        > 0.96
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out = [n for n in range(200) if zlib.crc32(b"%d" % n) % 5 == 0]
    pq.write_table(
        pa.table({"doc_id": held_out, "text": list(map(made_up, held_out))}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": held_out, "quality": [n % 2 for n in held_out]}),
        tmp_path / "labels.parquet",
    )
    assert not train_quality_classifier(spark, str(tmp_path)).vectors.any()
