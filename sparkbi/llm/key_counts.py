"""Exact corpus-wide counts of hashed keys, for corpora with roughly one key per word.

One row per key would be many times larger than the text. Instead, texts are partitioned into blocks of bounded size,
and each block sends its distinct keys, sorted and compressed, to the tasks that own their hash ranges. Responses hold
only the counts, in the same order. A key that occurs in every text costs one entry per block. With more than
``FAN_OUT`` blocks, counts are tree-aggregated over several levels, so that messages stay large and no task receives
from more than ``FAN_OUT`` senders.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbi.llm.arrays import lengths_to_offsets
from sparkbi.llm.texts import SLICE_BYTES, Texts, iter_text_slices
from sparkbi.settings import Limit, get_shuffle_partitions

BLOCK_BYTES = Limit("spark.sparkbi.llm.blockBytes", 6 * 1024 * 1024)
FAN_OUT = Limit("spark.sparkbi.llm.fanOut", 2048)

# A text slice of this size fits in the CPU cache, even with a few 64-bit hashes per byte.
_CACHED_BYTES = 64 * 1024

_REQUEST_SCHEMA = "sender bigint, receiver bigint, keys binary, counts binary"
_RESPONSE_SCHEMA = "sender bigint, receiver bigint, counts binary"


class Occurrences(NamedTuple):
    """A slice's uniformly distributed 64-bit ``keys``, their text indices (``owners``), and caller ``details``."""

    keys: np.ndarray
    owners: np.ndarray
    details: tuple = ()


CountedSlices = Iterable[tuple[Texts, Occurrences, np.ndarray]]


def map_with_counts(
    df: DataFrame,
    group_col: str,
    size_bytes: int,
    extract_keys: Callable[[Texts], Occurrences],
    finalize: Callable[[CountedSlices], pa.Table],
    schema: str,
) -> DataFrame:
    """Annotate each key occurrence with the number of distinct ``group_col`` values that have that key in ``df``.

    ``extract_keys`` finds the keys in a slice of the ``text`` column, and ``size_bytes`` is that column's approximate
    total size. ``finalize`` receives a block's slices, each with its occurrences and their counts, and returns rows
    matching ``schema``. All rows with the same ``group_col`` value are in the same block.
    """
    spark = df.sparkSession
    n_blocks = 1 + max(
        size_bytes // BLOCK_BYTES.of(spark),
        min(size_bytes // SLICE_BYTES, get_shuffle_partitions(spark) - 1),
    )
    depth = max(1, math.ceil(math.log(n_blocks, max(FAN_OUT.of(spark), 2))))
    fan_out = math.floor(n_blocks ** (1 / depth))
    fan_out += fan_out**depth < n_blocks

    def request_counts(block: pa.Table) -> pa.Table:
        slices = list(iter_text_slices(block.to_batches(), _CACHED_BYTES))
        extracted = [extract_keys(texts)[:2] for texts in slices]
        row_ids = np.concatenate(
            [
                base + ids
                for base, (_, ids) in zip(
                    lengths_to_offsets(list(map(len, slices))), extracted
                )
            ]
        )
        group_ids = (
            block[group_col]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()[row_ids]
        )
        keys, inverse = np.unique(
            np.concatenate([keys for keys, _ in extracted]), return_inverse=True
        )
        key_group_pairs = np.sort(inverse * len(block) + group_ids)
        counts = np.bincount(
            key_group_pairs[np.diff(key_group_pairs, prepend=-1) > 0] // len(block)
        )
        return _build_count_requests(
            block["block"][0].as_py(), 0, fan_out, keys, counts
        )

    def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        slices = list(iter_text_slices(block.to_batches(), _CACHED_BYTES))
        extracted = [extract_keys(texts) for texts in slices]
        inverse = _merge([occurrences.keys for occurrences in extracted])[1]
        totals = _merge_count_responses(responses)
        return finalize(
            zip(slices, extracted, (totals[indices] for indices in inverse))
        )

    blocks = df.withColumn(
        "block", F.pmod(F.xxhash64(group_col), F.lit(n_blocks))
    ).groupBy("block")
    responses_df = _answer(
        blocks.applyInArrow(request_counts, _REQUEST_SCHEMA), 1, depth, fan_out
    )
    return blocks.cogroup(responses_df.groupBy("sender")).applyInArrow(
        finalize_block, schema
    )


def _answer(requests_df: DataFrame, level: int, depth: int, fan_out: int) -> DataFrame:
    """Resolve count requests. The last level computes the totals; earlier ones forward requests and relay responses."""

    def sum_counts(
        requests: pa.Table,
    ) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        keys, inverse = _merge(
            [np.cumsum(deltas) for deltas in _unpack(requests["keys"])]
        )
        return (
            keys,
            inverse,
            np.bincount(
                np.concatenate(inverse), np.concatenate(_unpack(requests["counts"]))
            ),
        )

    def build_responses(
        requests: pa.Table, parent_responses: pa.Table | None
    ) -> pa.Table:
        _, inverse, sums = sum_counts(requests)
        totals = (
            sums
            if parent_responses is None
            else _merge_count_responses(parent_responses)
        )
        counts = pa.array([_pack(totals[indices]) for indices in inverse], pa.binary())
        return requests.select(["sender", "receiver"]).append_column("counts", counts)

    def forward_requests(requests: pa.Table) -> pa.Table:
        keys, _, sums = sum_counts(requests)
        return _build_count_requests(
            requests["receiver"][0].as_py(), level, fan_out, keys, sums
        )

    by_receiver = requests_df.groupBy("receiver")
    if level == depth:
        return by_receiver.applyInArrow(
            lambda requests: build_responses(requests, None), _RESPONSE_SCHEMA
        )
    responses_df = _answer(
        by_receiver.applyInArrow(forward_requests, _REQUEST_SCHEMA),
        level + 1,
        depth,
        fan_out,
    )
    return by_receiver.cogroup(responses_df.groupBy("sender")).applyInArrow(
        build_responses, _RESPONSE_SCHEMA
    )


def _build_count_requests(
    sender: int, level: int, fan_out: int, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Range-partition sorted keys into one request per receiver.

    At each level, a task serves ``fan_out`` times as many blocks over a key range ``fan_out`` times smaller.
    """
    n_ranges = fan_out ** (level + 1)
    first_receiver = sender // n_ranges * n_ranges
    receivers, starts = np.unique((keys >> 32) * n_ranges >> 32, return_index=True)
    partitions = [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(keys)])
    ]
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[starts] = keys[starts]
    return pa.table(
        {
            "sender": np.full(len(partitions), sender),
            "receiver": first_receiver + receivers.astype(np.int64),
            "keys": pa.array(
                [_pack(deltas[partition]) for partition in partitions], pa.binary()
            ),
            "counts": pa.array(
                [_pack(counts[partition]) for partition in partitions], pa.binary()
            ),
        }
    )


def _merge(key_lists: Sequence[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct keys and each input list's indices into them."""
    keys, inverse = np.unique(np.concatenate(key_lists), return_inverse=True)
    return keys, np.split(inverse, lengths_to_offsets(list(map(len, key_lists)))[1:-1])


def _merge_count_responses(responses: pa.Table) -> np.ndarray:
    return np.concatenate(
        [np.zeros(0, np.uint64), *_unpack(responses.sort_by("receiver")["counts"])]
    )


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers. Grouping bytes by significance lets leading zeros compress away."""
    return zstandard.compress(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _unpack(column: pa.ChunkedArray) -> list[np.ndarray]:
    planes = (
        np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
        for packed in column.to_pylist()
    )
    return [np.stack(plane, axis=1).view("<u8").ravel() for plane in planes]
