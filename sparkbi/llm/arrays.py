"""Small NumPy helpers for ragged arrays and hashing."""

import numpy as np

# The multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN), -1, 2**64))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of a ragged array. Empty segments sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(
        len(non_empty), np.float64 if values.dtype.kind == "f" else np.int64
    )
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def merge_spans(
    starts: np.ndarray, stops: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge overlapping or adjacent half-open spans. Spans that meet at a boundary are not merged."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_split = np.ones(len(starts) + 1, bool)
    is_split[1:-1] = (starts[1:] > max_stops[:-1]) | np.isin(starts[1:], boundaries)
    return starts[is_split[:-1]], max_stops[is_split[1:]]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def hash_spans(
    symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash of the symbols in each non-empty span."""
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * np.cumprod(np.full(len(symbols), GOLDEN)), out=prefix_sums[1:])
    shifts = np.cumprod(np.full(len(symbols), _GOLDEN_INVERSE))[starts]
    return mix_bits(
        mix_bits((prefix_sums[stops] - prefix_sums[starts]) * shifts)
        + (stops - starts).astype(np.uint64)
    )
