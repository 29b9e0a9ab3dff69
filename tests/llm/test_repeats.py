import hashlib
import random
import re

import pytest

from sparkbi.llm.key_counts import BLOCK_BYTES, FAN_OUT
from sparkbi.llm.repeats import remove_repeats, deduplicate_passages
from sparkbi.llm.reports import repeated_passage_report
from sparkbi.llm.scratch import Scratch
from sparkbi.llm.suffix_array import rank_repeated_suffixes
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, random_text
from tests.support import NO_BROADCASTS, collect_sorted, spark_settings


def brute_force_remove_repeats(rows, window_size):
    """Yield (document ID, byte count, removed byte count, removed spans, retained bytes) for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(
        (text for text in texts if text[0] is not None), reverse=True
    ):
        first_doc_by_window.update(
            dict.fromkeys(
                (
                    data[start : start + window_size]
                    for start in range(len(data) - window_size + 1)
                ),
                doc_id,
            )
        )
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + window_size]] < doc_id
            ):
                removal_mask[start : start + window_size] = b"x" * window_size
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), len(data) - len(retained), [
            run.span() for run in re.finditer(b"x+", removal_mask)
        ], retained


def make_overlapping_texts(seed, num_docs):
    """Build rows by concatenating overlapping fragments of a few source texts, some of them periodic."""
    rng = random.Random(seed)
    sources = [
        random_text(seed, 60),
        "ab" * 150,
        "é" * 200,
        "".join(rng.choices("01", k=300)),
        "one two three " * 30,
    ]

    def sample_fragment():
        start = rng.randrange(150)
        return rng.choice(sources)[start : start + rng.randrange(130)] + rng.choice(
            ["", "", "#", "\0"]
        )

    return [
        (
            rng.randrange(10, 400),
            "".join(sample_fragment() for _ in range(rng.randrange(6))),
        )
        for _ in range(num_docs)
    ]


def test_ranks_repeated_suffixes_lexicographically(spark):
    texts = [
        (0, 5, b"banana-bandana"),
        (1, 3, b"a bandanna, bananas"),
        (2, 5, b"-band"),
        (3, 9, b"ban"),
    ]
    df = spark.createDataFrame(texts, "text_id int, doc_id int, text binary").coalesce(
        1
    )
    with Scratch(spark, "test") as scratch:
        ranked = collect_sorted(
            rank_repeated_suffixes(df, 5, scratch),
            "rank",
            "text_id",
            "position",
            "first_doc",
        )
    assert [
        (texts[text_id][2][start : start + 5], first_doc)
        for _, text_id, start, first_doc in ranked
    ] == [
        (window, 3)
        for window in (b"anana", b"andan", b"banan", b"banda")
        for _ in range(2)
    ]
    assert len({rank for rank, *_ in ranked}) == 4


@pytest.mark.parametrize(
    ("size", "settings"),
    [
        (50, {}),
        (19, {**NO_BROADCASTS, BLOCK_BYTES.key: 30_000, FAN_OUT.key: 4}),
        (2, {}),
    ],
    ids=["default", "several hops", "tiny window"],
)
def test_remove_repeats_matches_brute_force(spark, size, settings):
    passage = random_text("passage", 40).replace("é", "e")
    edge_cases = [
        (6, passage),
        (7, f"<{passage[9 : 9 + size]}>"),
        (8, f"[{passage[9 : 8 + size]}]"),
    ]
    edge_cases += [(9, random_text("no id", 30)), *[(450, f"twice {passage}")] * 2]
    rows = [
        *EDGE_CASE_ROWS,
        *edge_cases,
        *make_overlapping_texts(size, 150),
        *((n, f"{n} {passage}") for n in range(500, 600)),
    ]
    with spark_settings(spark, settings):
        actual = collect_sorted(remove_repeats(documents(spark, rows), size))
    assert actual == sort_rows(brute_force_remove_repeats(rows, size))


def test_deduplication_preserves_character_boundaries_and_columns(spark):
    middle = "m" * 49
    docs = documents(
        spark,
        [
            (1, f"é{middle}é"),
            (2, f"a©{middle}èz"),
            (3, f"é{middle}é"),
            (4, None),
            (5, ""),
        ],
    )
    deduplicated_df = deduplicate_passages(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (1, f"é{middle}é"),
        (2, "az"),
        (4, None),
        (5, ""),
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [(1, random_text(1, 99)), (2, random_text(2, 99))]],
    ids=["empty", "nothing repeated"],
)
def test_input_without_repeats_is_unchanged(spark, rows):
    assert collect_sorted(remove_repeats(documents(spark, rows))) == list(
        brute_force_remove_repeats(rows, 50)
    )


def test_report_matches_brute_force_on_sample_corpus(spark, corpus_dir, corpus):
    expected = brute_force_remove_repeats(
        [(doc_id, row["text"]) for doc_id, row in sorted(corpus.items())], 50
    )
    assert collect_sorted(repeated_passage_report(spark, corpus_dir)) == [
        (*fields, len(spans), hashlib.sha256(retained).hexdigest())
        for *fields, spans, retained in expected
    ]
