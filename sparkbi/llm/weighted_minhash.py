"""Weighted MinHash over word shingles: hashing, weighted intersection and similarity-preserving signatures."""

import numpy as np

from sparkbi.llm.arrays import GOLDEN, hash_spans, mix_bits, expand_ranges
from sparkbi.llm.key_counts import Occurrences
from sparkbi.llm.texts import Texts

_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_TABLE_BITS = 10
_SHINGLES_PER_BATCH = 512


def hash_word_shingles(texts: Texts, size: int) -> Occurrences:
    """Hash every shingle of ``size`` words. A shorter text with at least one word produces a single shingle."""
    starts, stops = texts.runs(_IS_WORD_BYTE[texts.data])
    offsets = starts.searchsorted(texts.offsets)
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - size + 1, n_words > 0)
    shingle_starts = expand_ranges(offsets[:-1], n_shingles)
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    word_hashes = hash_spans(texts.data, starts, stops)
    return Occurrences(
        hash_spans(
            word_hashes,
            shingle_starts,
            shingle_starts + np.minimum(n_words, size)[text_indices],
        ),
        text_indices,
    )


def intersection_weight(
    shingles: np.ndarray,
    weights: np.ndarray,
    other_shingles: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Sum the minimum weight of each shingle common to two sets. Both must be sorted and non-empty."""
    indices = np.minimum(other_shingles.searchsorted(shingles), len(other_shingles) - 1)
    return np.minimum(weights, other_weights[indices]).sum(
        where=other_shingles[indices] == shingles, dtype=np.float64
    )


class WeightedSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    The collision probability of two sets' samples equals their weighted Jaccard similarity. Each shingle needs its own
    random ``r``, ``c`` and ``beta`` per sample; these come from precomputed tables indexed by three separate bit fields
    of its hash.
    """

    def __init__(self, n_samples: int) -> None:
        rng = np.random.default_rng(0)
        shape = (2**_TABLE_BITS, n_samples)
        tables = (
            rng.gamma(2, size=shape),
            np.log(rng.gamma(2, size=shape)),
            rng.random(shape),
        )
        self._tables = [table.astype(np.float32) for table in tables]

    def sample(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: for each sample, a hash of the selected shingle and its quantized weight."""
        sample_indices = np.arange(self._tables[0].shape[1])
        min_log_a = np.full(len(sample_indices), np.inf)
        signature = np.zeros(len(sample_indices), np.uint64)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            batch = slice(start, start + _SHINGLES_PER_BATCH)
            table_indices = [
                (shingles[batch] >> n * _TABLE_BITS & 2**_TABLE_BITS - 1).view(np.int64)
                for n in range(3)
            ]
            r, log_c, beta = (
                table.take(rows, axis=0)
                for table, rows in zip(self._tables, table_indices)
            )
            level = np.floor(np.log(weights[batch])[:, None] / r + beta)
            log_a = log_c - r * (level - beta + 1)
            min_index = log_a.argmin(axis=0), sample_indices
            candidates = (
                shingles[batch][min_index[0]]
                + level[min_index].astype(np.int64).view(np.uint64) * GOLDEN
            )
            signature = np.where(log_a[min_index] < min_log_a, candidates, signature)
            min_log_a = np.minimum(log_a[min_index], min_log_a)
        return mix_bits(signature + sample_indices.astype(np.uint64))
