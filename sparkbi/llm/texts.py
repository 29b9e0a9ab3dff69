"""Task-side text processing: the UTF-8 bytes of many rows in one contiguous array, handled in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 256 * 1024


def normalize_text(column: Column | str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, the full text and ``extra_cols``, so other columns can't collide or be shuffled."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        normalize_text().alias("text"),
        *extra_cols
    )


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct so that they pass through an operator unchanged."""
    return F.struct("*").alias("row")


@dataclass(frozen=True)
class Texts:
    """A batch of rows with their texts concatenated in ``data``. Text ``i`` is ``data[offsets[i] : offsets[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> "Texts":
        return cls(rows, *get_byte_buffers(rows["text"]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and stops of the maximal runs of true values in ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[Texts]:
    """Split batches into slices of about ``slice_bytes``, keeping texts whole. An oversized text gets its own slice."""
    for batch in batches:
        offsets = get_byte_buffers(batch["text"])[1]
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                int(
                    np.searchsorted(offsets, offsets[start] + slice_bytes, side="right")
                )
                - 1,
            )
            yield Texts.of(batch.slice(start, stop - start))
            start = stop


def map_texts(
    rows: DataFrame,
    func: Callable[[Texts], dict],
    added_schema: str,
    slice_bytes: int = SLICE_BYTES,
    used: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each slice, replacing ``text`` and the ``used`` columns with those in ``added_schema``."""
    passthrough_schema = rows.drop("text", *used).schema

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in iter_text_slices(batches, slice_bytes):
            yield pa.record_batch(
                {name: texts.rows[name] for name in passthrough_schema.names}
                | func(texts)
            )

    return rows.mapInArrow(
        map_batches,
        StructType([*passthrough_schema, *StructType.fromDDL(added_schema)]),
    )


def get_byte_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary column's bytes, and the offsets of its values."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(
        column.type
    )
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, column.offset + len(column) + 1
    )[column.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose value ``i`` holds the bytes of ``data[offsets[i] : offsets[i + 1]]``."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column whose value ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def span_column(
    texts: Texts, starts: np.ndarray, stops: np.ndarray, **extra_fields: np.ndarray
) -> pa.Array:
    """Group sorted spans of ``texts.data`` into one list per text, with offsets relative to the start of that text."""
    base_offsets = texts.offsets[texts.owner_of(starts)]
    fields = {
        "start": starts - base_offsets,
        "stop": stops - base_offsets,
        **extra_fields,
    }
    return list_column(
        pa.StructArray.from_arrays(fields.values(), list(fields)),
        starts.searchsorted(texts.offsets),
    )


def split_distinct_parts(
    texts: Texts, start_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split the texts before every byte flagged in ``start_mask`` and dictionary-encode the parts.

    Returns the distinct parts, the dictionary index of each part, and the offsets of each text's parts.
    """
    is_boundary = np.append(start_mask, True)
    is_boundary[texts.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    parts = binary_column(texts.data, bounds).dictionary_encode()
    return (
        parts.dictionary,
        parts.indices.to_numpy(),
        np.searchsorted(bounds, texts.offsets),
    )
