"""Exact substring deduplication with a suffix array (Lee et al., 2022).

A byte is removed if it lies in a window of ``min_bytes`` that also occurs in a document with a smaller ``doc_id``.
Sorting a rank for every byte would shuffle a hundred times the corpus size. To avoid that, text that cannot be a
repeat is filtered out, the remaining chunks are deduplicated, and only their suffixes are sorted by prefix doubling.
Hashes are used only for filtering; everything removed is an exact byte-for-byte match.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbi.llm.arrays import merge_spans, lengths_to_offsets, owners, segment_sums
from sparkbi.llm.scratch import Scratch
from sparkbi.llm.shared_pieces import (
    deduplicate_chunks,
    extract_shared_chunks,
    filter_shared_anchors,
)
from sparkbi.llm.suffix_array import rank_repeated_suffixes
from sparkbi.llm.texts import (
    Texts,
    binary_column,
    select_id_and_text,
    map_texts,
    span_column,
    pack_row,
    normalize_text,
)
from sparkbi.workspace import materialize

# Corpus reduction passes, as (anchor length as a fraction of the window, anchors per chunk). Short anchors are sparse,
# so they are cheap on the full corpus. Long anchors, at one per chunk, leave little to sort.
_PASSES = ((0.6, 5), (0.86, 1))

_OFFSET_BITS = 32
_RESULT_SCHEMA = "n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the ``kept`` bytes of each row.

    Windows are matched against the original input and never cross documents. Repeats within a single document are
    kept, and null text is treated as empty. Rows with the same ``doc_id`` are not deduplicated against each other, and
    rows with a null ``doc_id`` are excluded from matching. Other columns are ignored.
    """
    texts = select_id_and_text(docs)
    return _remove_spans(
        texts.join(_find_repeated_windows(texts, min_bytes), "doc_id", "left"),
        min_bytes,
        whole_characters=False,
    )


def deduplicate_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove the spans found by ``remove_repeats`` from ``text``, after expanding them to character boundaries.

    Rows whose entire text is removed are dropped. Other columns, and texts without repeats, are unchanged.
    """
    packed = select_id_and_text(docs, pack_row())
    joined = packed.drop("text").join(
        _find_repeated_windows(packed, min_bytes), "doc_id", "left"
    )
    deduplicated = _remove_spans(
        joined.withColumn("text", normalize_text("row.text")),
        min_bytes,
        whole_characters=True,
    )
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(
        F.col("row.text")
    )
    remaining = deduplicated.where("n_removed = 0 OR n_removed < n_bytes")
    return remaining.withColumn("row", F.col("row").withField("text", text)).select(
        "row.*"
    )


def _base_offset() -> Column:
    """Return a hash-derived base offset for a text's positions, to distinguish texts that share a ``doc_id``."""
    return F.shiftleft(F.xxhash64("text"), _OFFSET_BITS)


def _find_repeated_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Return, per ``doc_id``, the sorted boundaries (``edges``) at which runs of repeated windows start and stop."""
    if window_size < 1:
        raise ValueError(f"A repeat must have at least one byte, not {window_size}")
    chunks = texts.where("doc_id IS NOT NULL").select(
        "doc_id",
        F.col("text").cast("binary").alias("text"),
        F.array(_base_offset()).alias("starts"),
    )
    with Scratch(texts.sparkSession, "repeats") as scratch:
        # Each pair of boundaries toggles whether its windows count as repeated: on when their chunk is extracted, off
        # if deduplication keeps that chunk, and on again if the suffix array finds them in an earlier document.
        boundary_dfs, num_windows = [], F.octet_length("text") - window_size + 1
        for fraction, anchors_per_chunk in _PASSES:
            shared = scratch.store(
                extract_shared_chunks(
                    chunks,
                    window_size,
                    max(1, int(fraction * window_size)),
                    anchors_per_chunk,
                )
            )
            chunks = scratch.store(deduplicate_chunks(shared))
            boundary_dfs += [
                _mark_boundaries(shared, F.lit(0), num_windows),
                _mark_boundaries(chunks, F.lit(0), num_windows),
            ]
        chunks = scratch.store(
            filter_shared_anchors(chunks).withColumn(
                "text_id", F.monotonically_increasing_id()
            )
        )
        repeats = rank_repeated_suffixes(chunks, window_size, scratch).where(
            "doc_id > first_doc"
        )
        boundary_dfs.append(
            _mark_boundaries(
                repeats.drop("doc_id").join(chunks, "text_id"),
                F.col("position"),
                F.lit(1),
            )
        )
        edges = F.flatten(F.collect_list("edges")).alias("edges")
        boundaries = (
            reduce(DataFrame.unionByName, boundary_dfs).groupBy("doc_id").agg(edges)
        )
        return materialize(
            boundaries.mapInArrow(_cancel_paired_boundaries, boundaries.schema).where(
                "size(edges) > 0"
            )
        )


def _mark_boundaries(
    chunks: DataFrame, offset: Column, num_windows: Column
) -> DataFrame:
    """Return the ``edges`` enclosing ``num_windows`` windows from ``offset``, for every occurrence of a chunk."""
    run_start = F.col("start") + offset
    occurrences = chunks.withColumn("start", F.explode("starts"))
    return occurrences.select(
        "doc_id", F.array(run_start, run_start + num_windows).alias("edges")
    )


def _cancel_paired_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the boundaries that occur an odd number of times in a document, in ascending order."""
    for batch in batches:
        edge_counts = (
            np.unique(edges.values.to_numpy(), return_counts=True)
            for edges in batch["edges"]
        )
        unpaired = pa.array(
            [edges[counts % 2 == 1] for edges, counts in edge_counts],
            pa.list_(pa.int64()),
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "edges": unpaired})


def _remove_spans(df: DataFrame, window_size: int, whole_characters: bool) -> DataFrame:
    """Remove the windows delimited by ``edges`` from each ``text``, using only edges that match its base offset."""

    def process_slice(texts: Texts) -> dict:
        edges = texts.rows["edges"]
        text_idx = owners(
            lengths_to_offsets(edges.value_lengths().fill_null(0).to_numpy())
        )
        starts, stops = (
            (edges.flatten().to_numpy() + texts.offsets[text_idx]).reshape(-1, 2).T
        )
        stops = stops + window_size - 1
        if whole_characters:
            char_offsets = np.flatnonzero(np.append(texts.data & 0xC0 != 0x80, True))
            starts = char_offsets[char_offsets.searchsorted(starts, "right") - 1]
            stops = char_offsets[char_offsets.searchsorted(stops)]
        starts, stops = merge_spans(starts, stops, texts.offsets)
        n_bytes = np.diff(texts.offsets)
        n_removed = segment_sums(stops - starts, starts.searchsorted(texts.offsets))
        run_lengths = np.diff(
            np.column_stack([starts, stops]).ravel(), prepend=0, append=len(texts.data)
        )
        kept_bytes = texts.data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        return {
            "n_bytes": n_bytes,
            "n_removed": n_removed,
            "spans": span_column(texts, starts, stops),
            "kept": binary_column(kept_bytes, lengths_to_offsets(n_bytes - n_removed)),
        }

    local_edges = F.expr(
        f"filter(transform(edges, edge -> edge ^ origin), edge -> shiftright(edge, {_OFFSET_BITS}) = 0)"
    )
    with_edges = df.withColumn("origin", _base_offset()).withColumn(
        "edges", local_edges
    )
    return map_texts(
        with_edges, process_slice, _RESULT_SCHEMA, used=["edges", "origin"]
    )
