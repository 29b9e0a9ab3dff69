"""Benchmark decontamination: match the n-grams of all test items in one pass per text with an Aho-Corasick automaton.

Documents and items are normalised identically: A-Z are lowercased, and words are runs of digits, a-z and non-ASCII
characters. An n-gram is ``window`` consecutive words of an item. A shorter item yields a single n-gram, and an item
without words yields none.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbi.functions.names import named
from sparkbi.llm.arrays import merge_spans, lengths_to_offsets
from sparkbi.llm.texts import (
    Texts,
    select_id_and_text,
    map_texts,
    iter_text_slices,
    span_column,
    pack_row,
)
from sparkbi.workspace import materialize

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])

_MATCH_SCHEMA = """
    n_words bigint, item_ids array<string>,
    spans array<struct<start: bigint, stop: bigint, first_word: bigint, stop_word: bigint>>
"""


class BenchmarkIndex:
    """An index of benchmark n-grams, broadcast to the executors.

    ``fields`` names an item's text columns, such as its question and answer. Null texts are skipped, and a null
    ``item_id`` is reported as the empty string. An automaton uses about 400 bytes of memory per byte of text, so a
    benchmark larger than ``automaton_bytes`` is sharded across several automata.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        fields: Sequence[str] = ("text",),
        window: int = 10,
        automaton_bytes: int = 2**19,
    ) -> None:
        items = benchmark.select(
            F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
            F.explode(F.array_compact(F.array(*map(named, fields)))).alias("text"),
        )
        size_bytes = (
            items.agg(
                F.sum(F.octet_length("text") + F.octet_length("item_id") + 1)
            ).first()[0]
            or 1
        )
        n_shards = -(-size_bytes // automaton_bytes)
        shards = (
            items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == n)
            for n in range(n_shards)
        )
        sc = benchmark.sparkSession.sparkContext
        self.automata = [
            sc.broadcast(_build_automaton(shard.toArrow(), window)) for shard in shards
        ]


def find_contamination(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Find the benchmark n-grams that occur in each document.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), the sorted matching ``item_ids``, and
    ``spans``. A span is a maximal run of matched words: ``start`` and ``stop`` are byte offsets in the original text,
    and ``first_word`` and ``stop_word`` are word offsets.

    Null and empty texts have no words, and an empty benchmark matches nothing. Duplicate rows and rows with a null id
    are scanned like any other, and other columns are ignored.
    """
    text_df = select_id_and_text(docs)
    if len(index.automata) == 1:
        matches_df = _scan(text_df, index.automata[0])
    else:
        keyed_df = text_df.withColumn("digest", F.sha2("text", 256))
        matches_df = _merge_matches(
            [_scan(keyed_df, automaton) for automaton in index.automata]
        )
    n_hit = "aggregate(spans, 0L, (hit, span) -> hit + span.stop_word - span.first_word) AS n_hit"
    return matches_df.selectExpr("doc_id", "n_words", n_hit, "item_ids", "spans")


def drop_contaminated(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Drop rows that contain any benchmark n-gram, leaving all columns unchanged."""
    for shard_id, automaton in enumerate(index.automata):
        # Materialize between scans so that a task never holds two automata in memory.
        text_df = select_id_and_text(
            materialize(docs) if shard_id else docs, pack_row()
        )
        docs = _scan(text_df, automaton).where(F.size("spans") == 0).select("row.*")
    return docs


def _normalise(texts: Texts) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """Return the words as one space-padded string, the space offsets, and each word's original start and stop."""
    in_word = _IS_WORD_BYTE[texts.data]
    starts, stops = texts.runs(in_word)
    bounds = lengths_to_offsets(stops - starts)
    normalised = np.insert(_LOWER_CASE[texts.data[in_word]], bounds, ord(" "))
    return (
        normalised.tobytes().decode("latin-1"),
        bounds + np.arange(len(bounds)),
        starts,
        stops,
    )


def _build_automaton(
    items: pa.Table, window: int
) -> tuple[ahocorasick.Automaton, np.ndarray, list[set[str]]]:
    """Return an automaton that emits n-gram ids, along with each n-gram's word count and item ids."""
    items_by_ngram = defaultdict(set)
    for texts in iter_text_slices(items.to_batches()):
        normalised, space_offsets, starts, _ = _normalise(texts)
        for item, (first, stop) in zip(
            texts.rows["item_id"].to_pylist(),
            pairwise(starts.searchsorted(texts.offsets)),
        ):
            n_words = min(window, stop - first)
            for word_idx in range(first, stop - n_words + 1) if n_words else ():
                items_by_ngram[
                    normalised[
                        space_offsets[word_idx] : space_offsets[word_idx + n_words] + 1
                    ]
                ].add(item)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for ngram_id, ngram in enumerate(items_by_ngram):
        automaton.add_word(ngram, ngram_id)
    automaton.make_automaton()
    return (
        automaton,
        np.array([ngram.count(" ") - 1 for ngram in items_by_ngram], np.int64),
        list(items_by_ngram.values()),
    )


def _scan(df: DataFrame, broadcast_automaton: Broadcast) -> DataFrame:
    def find_matches(texts: Texts) -> dict:
        automaton, ngram_lengths, items_by_ngram = broadcast_automaton.value
        normalised, space_offsets, starts, stops = _normalise(texts)
        matches = chain.from_iterable(
            automaton.iter(normalised) if items_by_ngram else ()
        )
        ends, ngrams = np.fromiter(matches, np.int64).reshape(-1, 2).T
        stop = space_offsets.searchsorted(ends)
        first = stop - ngram_lengths[ngrams]
        word_offsets = starts.searchsorted(texts.offsets)
        row_ids = texts.owner_of(starts[first])
        first, stop, ngrams, row_ids = np.stack([first, stop, ngrams, row_ids])[
            :, stop <= word_offsets[row_ids + 1]
        ]
        matched_items = [set() for _ in range(len(texts))]
        for row_id, ngram_id in set(zip(row_ids.tolist(), ngrams.tolist())):
            matched_items[row_id] |= items_by_ngram[ngram_id]
        first, stop = merge_spans(first, stop, word_offsets)
        base = word_offsets[texts.owner_of(starts[first])]
        return {
            "n_words": np.diff(word_offsets),
            "item_ids": pa.array(
                [sorted(items) for items in matched_items], pa.list_(pa.string())
            ),
            "spans": span_column(
                texts,
                starts[first],
                stops[stop - 1],
                first_word=first - base,
                stop_word=stop - base,
            ),
        }

    return map_texts(df, find_matches, _MATCH_SCHEMA)


def _merge_matches(scans: list[DataFrame]) -> DataFrame:
    """Merge the matches that several automata found in the same rows."""
    merged_spans = F.expr("""
        aggregate(spans, slice(spans, 1, 1), (merged, span) -> CASE
            WHEN span.first_word > element_at(merged, -1).stop_word THEN array_append(merged, span)
            WHEN span.stop_word <= element_at(merged, -1).stop_word THEN merged
            ELSE array_append(slice(merged, 1, size(merged) - 1), struct(
                element_at(merged, -1).start AS start, span.stop AS stop,
                element_at(merged, -1).first_word AS first_word, span.stop_word AS stop_word
            ))
        END)
    """)
    array_cols = ("item_ids", "spans")
    agg_exprs = (
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)
        for name in array_cols
    )
    return (
        reduce(DataFrame.unionByName, scans)
        .groupBy("doc_id", "digest", "n_words")
        .agg(*agg_exprs, (F.count("*") / len(scans)).cast("int").alias("repeats"))
        .select(
            "doc_id",
            "n_words",
            "item_ids",
            merged_spans.alias("spans"),
            F.explode(F.sequence(F.lit(1), "repeats")),
        )
    )
