import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sparkbi.llm.packing import assemble_sequences, pack_documents, plan_chunk_lengths
from sparkbi.llm.reports import packing_report
from sparkbi.llm.texts import Texts
from sparkbi.llm.token_ids import WordEncoder, read_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text
from tests.support import NO_BROADCASTS, get_final_plan, spark_settings

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "\x1f",
    "\x85",
    "a",
    "the",
    "'s",
    "7",
    "!",
    "é",
    "🙂",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(read_tokenizer())


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_word_encoder_matches_full_text_tokenization(encoder, ids_of, texts):
    ids, offsets = encoder.encode(Texts.of(pa.record_batch({"text": texts})))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        ids_of(text) for text in texts
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_splits_document_only_when_it_saves_enough_padding():
    plans = plan_chunk_lengths(capacity=120, classes=4, cut_cost=5)
    assert [plans[length] for length in (0, 7, 58, 116, 100, 68)] == [
        [],
        [7],
        [58],
        [116],
        [60, 40],
        [40, 28],
    ]
    assert all(sum(plan) == length for length, plan in enumerate(plans))


def assert_harmonic_packing(chunks, capacity):
    """Assert that sequences have no gaps and that at most one in size class k has fewer than k chunks.

    Return the chunks grouped by sequence ID and ordered by offset.
    """
    sequences = defaultdict(list)
    for row in sorted(chunks, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    assert sorted(sequences) == list(range(len(sequences)))
    underfilled_counts = Counter()
    for seq_chunks in sequences.values():
        (size_class,) = {chunk.size_class for chunk in seq_chunks}
        assert [chunk.offset for chunk in seq_chunks] == list(
            accumulate((chunk.length for chunk in seq_chunks[:-1]), initial=0)
        )
        assert len(seq_chunks) <= size_class and all(
            0 < chunk.length <= capacity // size_class for chunk in seq_chunks
        )
        underfilled_counts[size_class] += len(seq_chunks) < size_class
    assert max(underfilled_counts.values(), default=0) <= 1
    return sequences


@pytest.mark.parametrize(
    "session_settings", [{}, NO_BROADCASTS], ids=["broadcast", "shuffled"]
)
def test_packing_round_trips_all_documents(spark, ids_of, session_settings):
    rows = [*EDGE_CASE_ROWS, *((n, random_text(n, n)) for n in range(10, 70))]
    with spark_settings(spark, session_settings):
        packed_df = pack_documents(documents(spark, rows), capacity=256, classes=6)
        chunks = packed_df.collect()
        assembled = assemble_sequences(packed_df, 256, pad_id=70_000).collect()
    sequences = assert_harmonic_packing(chunks, 256)
    actual = Counter()
    for sequence in assembled:
        ids, seq_chunks = (
            np.frombuffer(sequence.ids, "<u4").tolist(),
            sequences[sequence.sequence_id],
        )
        assert sequence.doc_ids == [chunk.doc_id for chunk in seq_chunks]
        assert ids[sum(sequence.lengths) :] == [70_000] * (256 - sum(sequence.lengths))
        actual.update(
            (chunk.doc_id, chunk.start + n, ids[chunk.offset + n])
            for chunk in seq_chunks
            for n in range(chunk.length)
        )
    assert actual == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate([*ids_of(text), 1])
    )


@pytest.mark.parametrize("workers", [1, 17])
def test_sequences_span_batches_and_partitions(spark, monkeypatch, workers):
    monkeypatch.setattr("sparkbi.llm.packing._BYTES_PER_ENCODING", 40)
    docs = documents(
        spark, [(n, random_text(n, 1 + n % 4)) for n in range(40)]
    ).repartition(workers)
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        packed_df = pack_documents(docs)
    assert [
        len(chunks)
        for _, chunks in sorted(
            assert_harmonic_packing(packed_df.collect(), 2048).items()
        )
    ] == [12, 12, 12, 4]
    assert "Exchange hashpartitioning" not in get_final_plan(packed_df)


def test_empty_input_produces_no_sequences(spark):
    assert assemble_sequences(pack_documents(documents(spark, []))).collect() == []


def test_report_has_correct_checksums_and_low_padding(
    spark, corpus_dir, corpus, ids_of
):
    chunks = packing_report(spark, corpus_dir).collect()
    ids = {
        doc_id: np.array([*ids_of(row["text"]), 1], "<u4")
        for doc_id, row in corpus.items()
    }
    for chunk in chunks:
        assert chunk.doc_tokens == len(ids[chunk.doc_id])
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
    total_tokens = sum(map(len, ids.values()))
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert total_tokens > 0.96 * 2048 * len(assert_harmonic_packing(chunks, 2048))
