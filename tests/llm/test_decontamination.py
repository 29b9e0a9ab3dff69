import random
import re

import pytest

from sparkbi.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from sparkbi.llm.reports import contamination_report
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, random_text
from tests.support import assert_matches_sql, collect_sorted


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").coalesce(1)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        size = min(window, len(split_words(item)))
        ngrams = {
            tuple(split_words(item)[n : n + size])
            for n in range(len(split_words(item)) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(words), len(matched_positions), sorted(matched_ids)


def test_spans_are_byte_offsets_into_original_text(spark):
    items_df = spark.createDataFrame(
        [(9, "Who ate the pie?", "Zoë did")],
        "item_id int, question string, answer string",
    )
    text = "Éh -- WHO  ate,\nthe pie!? Nobody. (Zoë did.) Zoë didn't"
    index = BenchmarkIndex(items_df, ["question", "answer"], window=3)
    (row,) = find_contamination(documents(spark, [(1, text)]), index).collect()
    assert [text.encode()[span.start : span.stop].decode() for span in row.spans] == [
        "WHO  ate,\nthe pie",
        "Zoë did",
    ]
    assert (row.n_words, row.n_hit, row.item_ids) == (11, 6, ["9"])


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs_df = documents(
        spark,
        [(1, "one two"), (2, "three"), (3, "one two three"), (4, "one two three")],
    )
    index = BenchmarkIndex(benchmark(spark, [(1, "one two three")]))
    result_df = find_contamination(docs_df.orderBy("doc_id").coalesce(1), index)
    assert collect_sorted(result_df, "doc_id", "n_hit") == [
        (1, 0),
        (2, 0),
        (3, 3),
        (4, 3),
    ]


@pytest.mark.parametrize(
    "automaton_bytes", [2**19, 120], ids=["one automaton", "several"]
)
def test_contamination_matches_brute_force_reference(spark, automaton_bytes):
    rng = random.Random(1)

    def make_text(num_words):
        return "".join(
            rng.choice(["a", "B", "b", "é", "É", "7"]) + rng.choice(" ,\n_")
            for _ in range(num_words)
        )

    items = [
        *((n, make_text(n % 7 + 2)) for n in range(8, 20)),
        (1, None),
        (2, "?!"),
        (None, "数据"),
    ]
    items.append((3, random_text("twice", 6)))
    rows = [*EDGE_CASE_ROWS, *((n, make_text(n - 10)) for n in range(10, 60))]
    docs_df = documents(spark, rows)
    index = BenchmarkIndex(benchmark(spark, items), ["text"], 4, automaton_bytes)
    expected = [
        (doc_id, *brute_force_contamination(text, items, 4)) for doc_id, text in rows
    ]
    assert (len(index.automata) > 1) == (automaton_bytes == 120)
    assert collect_sorted(
        find_contamination(docs_df, index), "doc_id", "n_words", "n_hit", "item_ids"
    ) == sort_rows(expected)
    clean_df = drop_contaminated(docs_df, index)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted(clean_df, "doc_id", "text") == sort_rows(
        row for row, stats in zip(rows, expected) if not stats[2]
    )


def test_empty_tables(spark):
    empty_index = BenchmarkIndex(benchmark(spark, []))
    assert collect_sorted(
        find_contamination(documents(spark, [(1, "a b")]), empty_index)
    ) == [(1, 2, 0, [], [])]
    assert find_contamination(documents(spark, []), empty_index).collect() == []


def test_contamination_report_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        contamination_report(spark, corpus_dir), contamination_report, corpus_dir
    )
