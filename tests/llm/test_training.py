from collections import Counter

import pytest

from sparkbi.llm.training import SampleLimits, sample_texts
from tests.support import executed_plans


@pytest.fixture(scope="module")
def docs(spark):
    label = "if(id < 60, 'rare', 'common') AS label"
    return spark.range(3000).selectExpr(
        "id AS doc_id", "lpad(id, 9, '.') AS text", label
    )


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(docs):
    row_limited = sample_texts(docs, docs, SampleLimits(rows=50))
    assert len(row_limited) == 50
    assert (
        sample_texts(
            docs.repartition(5), docs.repartition(3), SampleLimits(50, text_bytes=205)
        )
        == row_limited[:20]
    )


def test_balanced_sample_evens_out_label_distribution(docs):
    label_counts = Counter(
        sample_texts(docs, docs, SampleLimits(rows=80), balanced=True)[
            "label"
        ].to_pylist()
    )
    assert 25 < label_counts["rare"] < 55


@pytest.mark.parametrize("balanced", [False, True])
def test_sampling_uses_only_equi_joins(spark, docs, balanced):
    with executed_plans(spark) as plans:
        sample_texts(docs, docs, SampleLimits(rows=80), balanced)
    assert plans and not [
        plan for plan in plans if "NestedLoop" in plan or "Cartesian" in plan
    ]
