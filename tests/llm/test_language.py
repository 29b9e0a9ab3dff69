import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkbi.llm.language import fit_language_model, identify_languages
from sparkbi.llm.recurrent import PADDING, ByteNetwork
from sparkbi.llm.reports import language_report
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows
from tests.support import collect_sorted


def make_synthetic_text(language, length, seed=0):
    """Generate text in one of two synthetic languages with equal letter frequencies but different letter order."""
    words = {"up": ["abc", "bca", "cab"], "down": ["cba", "acb", "bac"]}[language]
    return " ".join(random.Random(seed).choices(words, k=length))


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *(
                (n, make_synthetic_text(["up", "down"][n % 2], 30, n))
                for n in range(100, 140)
            ),
        ],
    )
    language = F.expr(
        "if(doc_id BETWEEN 100 AND 139, if(doc_id % 2 = 0, 'up', 'down'), NULL)"
    )
    return fit_language_model(docs.withColumn("lang", language))


@pytest.fixture
def network():
    untrained = ByteNetwork.untrained(3, 2, np.random.default_rng(1))
    return ByteNetwork(*(array.astype(float) for array in untrained.weights))


def test_backpropagation_matches_finite_differences(network):
    symbols = np.array([[1, 2], [2, 2], [3, PADDING], [1, PADDING]])
    classes = np.array([0, 1])

    def loss():
        return -np.log(network.label(symbols)[:, classes, [0, 1]])[
            symbols != PADDING
        ].mean()

    for weights, gradient in zip(network.weights, network.gradients(symbols, classes)):
        perturbation = np.random.default_rng(2).normal(0, 1e-7, weights.shape)
        base_loss = loss()
        weights += perturbation
        assert loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4, abs=0
        )


def test_network_is_bidirectional_and_ignores_padding(network):
    def predict(*symbols):
        return network.label(np.array(symbols)[:, None])[:, 0, 0]

    assert predict(9, 2, 3)[1] != predict(1, 2, 3)[1] != predict(1, 2, 9)[1]
    assert predict(1, 2, 3, PADDING, PADDING)[:3] == pytest.approx(predict(1, 2, 3))


def test_model_learns_byte_order_and_pools_over_full_text(spark, model):
    texts = [
        make_synthetic_text("up", 9),
        make_synthetic_text("down", 9),
        f"{make_synthetic_text('up', 20_000)} {make_synthetic_text('down', 60_000)}",
    ]
    up, down, mixed = sorted(
        identify_languages(documents(spark, enumerate(texts)), model).collect()
    )
    assert (up.lang_pred, down.lang_pred, mixed.lang_pred) == ("up", "down", "down")
    assert mixed.probabilities == pytest.approx({"up": 0.25, "down": 0.75}, abs=0.02)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (6, "12 + 3 🙂")]
    result_df = identify_languages(documents(spark, rows), model).selectExpr(
        "doc_id", "lang_pred = 'und'", "score = 0"
    )
    assert collect_sorted(result_df) == sort_rows(
        (doc_id, doc_id in (1, 2, 3, 6), doc_id in (1, 2, 3, 6)) for doc_id, _ in rows
    )


def test_empty_tables(spark):
    untrained_model = fit_language_model(
        documents(spark, []).withColumn("lang", F.lit("en"))
    )
    assert collect_sorted(
        identify_languages(documents(spark, [(1, "a")]), untrained_model)
    ) == [(1, "und", 0, None)]
    assert identify_languages(documents(spark, []), untrained_model).collect() == []


def test_held_out_accuracy_exceeds_threshold(spark, corpus_dir, corpus):
    report = language_report(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(corpus)
    assert (
        np.mean(
            [
                row.lang_pred == corpus[row.doc_id]["lang"]
                for row in report
                if row.held_out
            ]
        )
        > 0.97
    )
