"""Harmonic bin packing (Lee and Lee, 1985) of tokenized documents into training sequences.

A chunk longer than 1/(k+1) and at most 1/k of the capacity belongs to size class k, and each sequence of that class
holds exactly k chunks. Each partition can therefore place its chunks independently with a counter. A prefix sum over
the partition counts then gives global positions, leaving at most one incomplete sequence per class in the whole corpus.
Each chunk stores the lengths of the previous k - 1, so its offset can be computed without shuffling by sequence.
"""

from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbi.llm.arrays import lengths_to_offsets, expand_ranges
from sparkbi.llm.scratch import write_scratch_table
from sparkbi.llm.texts import (
    binary_column,
    select_id_and_text,
    list_column,
    iter_text_slices,
)
from sparkbi.llm.token_ids import ID_TYPE, WordEncoder, read_tokenizer
from sparkbi.operators.joins import Lookup, join_lookup
from sparkbi.workspace import new_run_dir

_CHUNK_SCHEMA = """
    doc_id bigint, start bigint, length bigint, doc_tokens bigint,
    size_class bigint, place bigint, earlier array<bigint>, ids binary
"""

# Larger batches contain a smaller fraction of unseen words to encode.
_BYTES_PER_ENCODING = 12 * 1024 * 1024


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    eos_id: int = 1,
    classes: int = 12,
    cut_cost: float = 16,
    output_dir: str | None = None,
) -> DataFrame:
    """Tokenize each text in full, append ``eos_id``, and pack the token ids into sequences of ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``start`` and ``length`` in the document, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` (consecutive from 0), ``offset`` in the sequence, ``size_class``, and ``ids`` as little-endian
    32-bit integers. A document is split when it exceeds the capacity or when splitting saves more than ``cut_cost``
    padding tokens. The token ids are written to the new directory ``output_dir``, by default in the shared workspace.

    A null or empty text produces only ``eos_id``. Duplicate rows and rows with a null id are processed normally,
    input order is preserved within each size class, and other columns are ignored.
    """
    if not 1 <= classes <= capacity:
        raise ValueError(
            f"There must be between 1 and {capacity} classes, not {classes}"
        )
    tokenizer_spec = read_tokenizer(tokenizer_file)
    plans = plan_chunk_lengths(capacity, classes, cut_cost)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder, stats = None, _WorkerStats(classes)
        for texts in iter_text_slices(batches, _BYTES_PER_ENCODING):
            encoder = encoder or WordEncoder(tokenizer_spec)
            token_ids, offsets = encoder.encode(texts)
            token_ids, doc_lengths = (
                np.insert(token_ids, offsets[1:], eos_id),
                np.diff(offsets) + 1,
            )
            splits = [
                [capacity] * (length // capacity) + plans[length % capacity]
                for length in doc_lengths.tolist()
            ]
            doc_indices = np.repeat(
                np.arange(len(texts)), [len(lengths) for lengths in splits]
            )
            lengths = np.fromiter(chain.from_iterable(splits), np.int64)
            chunk_offsets = lengths_to_offsets(lengths)
            size_class = np.minimum(capacity // lengths, classes)
            yield pa.record_batch(
                {
                    "doc_id": texts.rows["doc_id"].take(doc_indices),
                    "start": chunk_offsets[:-1]
                    - lengths_to_offsets(doc_lengths)[doc_indices],
                    "length": lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "size_class": size_class,
                    **stats.add(size_class, lengths),
                    "ids": binary_column(token_ids, chunk_offsets),
                }
            )

    chunks = select_id_and_text(docs).mapInArrow(tokenize_and_chunk, _CHUNK_SCHEMA)
    chunks = chunks.withColumns(
        {"ids_crc32": F.crc32("ids"), "worker": F.spark_partition_id()}
    )
    return _assign_sequences(
        write_scratch_table(
            chunks, output_dir or new_run_dir(docs.sparkSession, "pieces"), zstd_level=1
        ),
        classes,
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its chunks' ``doc_ids`` and ``lengths``, and the padded ``ids``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        capacity * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    sequences = (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .withColumn("ids", padded)
    )
    return sequences.selectExpr(
        "sequence_id", "parts.doc_id AS doc_ids", "parts.length AS lengths", "ids"
    )


def plan_chunk_lengths(capacity: int, classes: int, cut_cost: float) -> list[list[int]]:
    """For each length below the capacity, return the chunk lengths that minimize padding plus split cost."""

    def padding_cost(length: int) -> float:
        return capacity / min(capacity // length, classes) - length

    slot_sizes = [capacity // size_class for size_class in range(2, classes + 1)]
    best = [(0.0, [])]
    for length in range(1, capacity):
        split_plans = (
            (
                padding_cost(slot_size) + cut_cost + best[length - slot_size][0],
                [slot_size, *best[length - slot_size][1]],
            )
            for slot_size in slot_sizes
            if slot_size < length
        )
        best.append(
            min(
                [(padding_cost(length), [length]), *split_plans],
                key=lambda plan: plan[0],
            )
        )
    return [lengths for _, lengths in best]


class _WorkerStats:
    """Tracks one partition's chunk count and most recent chunk lengths (newest first) for each size class."""

    def __init__(self, classes: int) -> None:
        self._counts = dict.fromkeys(range(1, classes + 1), 0)
        self._latest = dict.fromkeys(self._counts, np.empty(0, np.int64))

    def add(self, size_class: np.ndarray, lengths: np.ndarray) -> dict:
        """Record a batch of chunks and return their ``place`` and ``earlier`` columns.

        ``place`` is the chunk's index within its size class in this partition. ``earlier`` holds the lengths of the
        preceding chunks that may share its sequence.
        """
        positions = np.empty_like(size_class)
        history_starts = np.empty_like(size_class)
        history = np.empty(0, np.int64)
        for k in self._counts:
            indices = np.flatnonzero(size_class == k)
            recent_lengths = np.append(lengths[indices][::-1], self._latest[k])
            positions[indices] = self._counts[k] + np.arange(len(indices))
            history_starts[indices] = (
                len(history) + len(indices) - np.arange(len(indices))
            )
            history = np.append(history, recent_lengths)
            self._counts[k] += len(indices)
            self._latest[k] = recent_lengths[: k - 1]
        sizes = np.minimum(positions, size_class - 1)
        return {
            "place": positions,
            "earlier": list_column(
                history[expand_ranges(history_starts, sizes)], lengths_to_offsets(sizes)
            ),
        }


def _assign_sequences(chunks: DataFrame, classes: int) -> DataFrame:
    size_classes = range(1, classes + 1)
    totals = {
        str(k): F.sum(F.when(F.col("size_class") == k, F.col("count")))
        for k in size_classes
    }
    worker_offsets = Lookup.of(_compute_worker_offsets(chunks, classes), **totals)
    first_sequence_ids = list(
        accumulate(
            (-(-(worker_offsets.metrics[str(k)] or 0) // k) for k in size_classes),
            initial=0,
        )
    )
    sequence_id = F.lit(first_sequence_ids)[F.col("size_class") - 1] + F.expr(
        "(before + place) div size_class"
    )
    slot = F.expr("(before + place) % size_class")
    offset = _prefix_sum(F.col("earlier"), slot) + F.when(
        F.col("place") < slot, F.col("filled")
    ).otherwise(0)
    return (
        join_lookup(chunks, worker_offsets, ["size_class", "worker"])
        .withColumns({"sequence_id": sequence_id, "offset": offset})
        .select(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
            "size_class",
            "ids",
        )
    )


def _compute_worker_offsets(chunks: DataFrame, classes: int) -> DataFrame:
    """Compute the chunk ``count`` and starting offsets for each size class and partition (``worker``).

    ``before`` is the number of chunks in preceding partitions. ``filled`` is the number of tokens that those chunks
    occupy in this partition's first sequence.
    """
    window = Window.partitionBy("size_class").orderBy("worker")
    latest_lengths = F.max_by(F.array_prepend("earlier", F.col("length")), "place")
    # Each partition here has at least one chunk, so an incomplete sequence began fewer than ``classes`` rows back.
    preceding_lengths = F.flatten(
        F.reverse(F.collect_list("latest").over(window.rowsBetween(-classes, -1)))
    )
    return (
        chunks.groupBy("size_class", "worker")
        .agg(F.count("*").alias("count"), latest_lengths.alias("latest"))
        .withColumns(
            {
                "before": F.sum("count").over(window) - F.col("count"),
                "inherited": preceding_lengths,
            }
        )
        .withColumn(
            "filled", _prefix_sum(F.col("inherited"), F.expr("before % size_class"))
        )
        .drop("latest", "inherited")
    )


def _prefix_sum(lengths: Column, count: Column) -> Column:
    return F.aggregate(
        F.slice(lengths, 1, count.cast("int")),
        F.lit(0).cast("bigint"),
        lambda total, n: total + n,
    )
