"""Reduces a corpus to the chunks that a suffix array has to sort, without losing any repeated window.

A window is a substring of the minimum repeat length, and its anchor is the minimum hash of its shorter substrings
(winnowing: Schleimer et al., 2003). Identical windows have the same anchor, so a window whose anchor occurs in no other
document is unique. The rest are split into chunks where the anchor changes, so identical text is chunked the same way.

A chunk is a row with ``doc_id``, the binary ``text``, its ``starts`` in that document and, after chunking, its first
``anchor``. Adjacent chunks overlap by the window size minus one byte, so each window belongs to exactly one chunk.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbi.llm.arrays import GOLDEN, mix_bits, expand_ranges
from sparkbi.llm.key_counts import CountedSlices, Occurrences, map_with_counts
from sparkbi.llm.texts import Texts
from sparkbi.operators.joins import join_on_keys

_CHUNK_SCHEMA = "doc_id bigint, anchor bigint, text binary, starts array<bigint>"
_WORD_BYTES = 8


def extract_shared_chunks(
    chunks: DataFrame, window_size: int, anchor_bytes: int, anchors_per_chunk: int
) -> DataFrame:
    """Extract the parts of ``chunks`` that cover every window whose anchor also occurs in another document."""

    def build_chunks(slices: CountedSlices) -> pa.Table:
        tables = [
            _slice_shared_chunks(
                texts, runs, doc_freq > 1, window_size, anchors_per_chunk
            )
            for texts, runs, doc_freq in slices
        ]
        grouped = pa.concat_tables(tables).group_by(
            ["doc_id", "anchor", "text"], use_threads=False
        )
        return grouped.aggregate([("start", "distinct")]).rename_columns(
            {"start_distinct": "starts"}
        )

    def extract_anchors(texts: Texts) -> Occurrences:
        return _find_anchored_runs(texts, window_size, anchor_bytes)

    # Short chunks are mostly overlap, so size the blocks for the expanded output rather than the input.
    expansion_factor = 1 + window_size // (
        anchors_per_chunk * (window_size - anchor_bytes + 2)
    )
    estimated_bytes = expansion_factor * (
        chunks.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    )
    return map_with_counts(
        chunks.select("doc_id", "text", "starts"),
        "doc_id",
        estimated_bytes,
        extract_anchors,
        build_chunks,
        _CHUNK_SCHEMA,
    )


def deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Deduplicate chunks by content, keeping the smallest ``doc_id``. Rows are combined map-side before the shuffle."""
    aggregations = F.min("doc_id").alias("doc_id"), F.min_by("starts", "doc_id").alias(
        "starts"
    )
    return chunks.groupBy("anchor", "text").agg(*aggregations)


def filter_shared_anchors(chunks: DataFrame) -> DataFrame:
    """Filter single-anchor chunks to those whose anchor also occurs in a chunk of another document.

    No other step reuses the join's shuffles, so adaptive query execution can split a hot anchor's skewed partition.
    """
    anchor_stats = chunks.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("several")
    )
    return join_on_keys(chunks, anchor_stats.where("several"), ["anchor"], "semi")


def _find_anchored_runs(
    texts: Texts, window_size: int, anchor_bytes: int
) -> Occurrences:
    """Find runs of consecutive windows with the same anchor. ``details`` holds each run's range of window starts."""
    num_bytes = len(texts.data)
    hashes_per_window = window_size - anchor_bytes + 1
    padded = np.concatenate([texts.data, np.zeros(window_size + _WORD_BYTES, np.uint8)])
    word_size = min(_WORD_BYTES, anchor_bytes)
    words = np.ndarray(
        num_bytes + window_size, "<u8", padded, strides=(1,)
    ) << np.uint64(8 * (_WORD_BYTES - word_size))
    words *= GOLDEN
    words ^= words >> np.uint64(32)
    min_hashes = np.zeros(num_bytes + hashes_per_window - 1, np.uint64)
    for shift in [
        *range(0, anchor_bytes - word_size, word_size),
        anchor_bytes - word_size,
    ]:
        min_hashes += words[shift : shift + len(min_hashes)]
        min_hashes *= GOLDEN
    covered = 1
    while step := min(covered, hashes_per_window - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    start_limits = np.maximum(texts.offsets[1:] - window_size + 1, texts.offsets[:-1])
    is_boundary = np.ones(num_bytes + 1, bool)
    is_boundary[1:-1] = min_hashes[1:] != min_hashes[:-1]
    is_boundary[texts.offsets] = is_boundary[start_limits] = True
    bounds = np.flatnonzero(is_boundary)
    text_idx = texts.owner_of(bounds[:-1])
    # The anchor never changes in periodic text. Splitting at fixed intervals yields only a few distinct chunks.
    num_splits = np.where(
        bounds[:-1] < start_limits[text_idx],
        -(-np.diff(bounds) // hashes_per_window),
        0,
    )
    run_idx = np.repeat(np.arange(len(num_splits)), num_splits)
    starts = bounds[run_idx] + hashes_per_window * expand_ranges(
        np.zeros_like(num_splits), num_splits
    )
    return Occurrences(
        mix_bits(min_hashes[starts]),
        text_idx[run_idx],
        (starts, np.minimum(starts + hashes_per_window, bounds[run_idx + 1])),
    )


def _slice_shared_chunks(
    texts: Texts,
    runs: Occurrences,
    is_shared: np.ndarray,
    window_size: int,
    anchors_per_chunk: int,
) -> pa.Table:
    """Merge shared runs into chunks and return one row per occurrence of a chunk in a document."""
    anchors, text_idx, starts, stops = (
        column[is_shared] for column in (runs.keys, runs.owners, *runs.details)
    )
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (
        (starts[1:] != stops[:-1])
        | (text_idx[1:] != text_idx[:-1])
        | (anchors[1:] % anchors_per_chunk == 0)
    )
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    anchors, text_idx, starts, stops = (
        anchors[is_first].view(np.int64),
        text_idx[is_first],
        starts[is_first],
        stops[is_last] + window_size - 1,
    )
    raw = texts.data.tobytes()
    chunk_texts = pa.array(
        [raw[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())],
        pa.binary(),
    )
    parent_starts = texts.rows["starts"].take(text_idx)
    chunk_idx = pc.list_parent_indices(parent_starts).to_numpy()
    positions = (
        parent_starts.flatten().to_numpy()
        + (starts - texts.offsets[text_idx])[chunk_idx]
    )
    doc_ids = texts.rows["doc_id"].take(text_idx[chunk_idx])
    return pa.table(
        {
            "doc_id": doc_ids,
            "anchor": anchors[chunk_idx],
            "text": chunk_texts.take(chunk_idx),
            "start": positions,
        }
    )
