from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sparkbi.llm.token_ids import read_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text
from tests.support import collect_sorted

QUESTION = random_text("question", 30)
PASSAGE = random_text("passage", 60).replace("é", "e")
CLEAN_DOCS = {n: random_text(n, 200) for n in range(100, 160)}
# Deliberately corrupted to fail the quality filter.
LOW_QUALITY_DOCS = {
    n: random_text(n, 200).upper().replace(" ", "!! ") for n in range(200, 230)
}
INJECTED_DOCS = {
    300: CLEAN_DOCS[100],
    301: f"{CLEAN_DOCS[101]} more",
    302: f"{random_text(302, 200)}.{PASSAGE}",
    303: f"{PASSAGE}:{random_text(303, 200)}",
    304: PASSAGE,
    305: f"{random_text(305, 200)} {QUESTION.replace(' ', ', ', 3)}",
}


def write_inputs(spark, data_dir, rows):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("bigint"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = dict.fromkeys([*CLEAN_DOCS, 1, 2, 3, 4, -(2**62)], 1) | dict.fromkeys(
        LOW_QUALITY_DOCS, 0
    )
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": list(labels.values())}),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the pipeline and return the input DataFrame followed by each stage's output."""
    data_dir = write_inputs(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*EDGE_CASE_ROWS, *(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()],
    )
    corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    names = ["documents", *(f"out/{name}" for name, _ in corpus_pipeline.STAGES)]
    return [spark.read.parquet(f"{data_dir}/{name}.parquet") for name in names]


def test_each_stage_drops_only_expected_documents(results):
    ids = [
        Counter(doc_id for (doc_id,) in collect_sorted(result, "doc_id"))
        for result in results[:-1]
    ]
    assert [
        sorted((before - after).elements()) for before, after in zip(ids, ids[1:])
    ] == [
        list(LOW_QUALITY_DOCS),
        [2, 5, 300, 301],
        [304],
        [305],
    ]
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])


def test_removes_only_later_occurrence_of_duplicate_passage(results):
    before, after = (
        set(collect_sorted(results[index], "doc_id", "text", "n_chars"))
        for index in (0, -2)
    )
    assert after - before == {
        (303, f":{random_text(303, 200)}", len(random_text(303, 200)) + 1)
    }


def test_packs_all_retained_documents(results):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    token_counts_df = (
        results[-1].groupBy("doc_id").agg(F.sum(F.octet_length("ids")) / 4)
    )
    retained_rows = collect_sorted(results[-2], "doc_id", "text")
    assert collect_sorted(token_counts_df) == [
        (doc_id, len(tokenizer.encode(text or "")) + 1)
        for doc_id, text in retained_rows
    ]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [])).collect() == []
