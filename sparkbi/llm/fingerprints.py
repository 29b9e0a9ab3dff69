"""Subtractable document fingerprints based on invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

Each paragraph's digest is added to one cell in each subtable. Subtracting the tables of two versions cancels their
shared paragraphs, regardless of document length. A cell with a single digest (a pure cell) can be decoded, and peeling
that digest from its other cells exposes more. If decoding stalls, both versions are sketched again with larger tables.

A paragraph is a non-blank line with surrounding whitespace stripped. Order is ignored, but duplicates are counted.
"""

import base64
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbi.functions.names import named
from sparkbi.llm.arrays import GOLDEN, mix_bits, lengths_to_offsets, owners
from sparkbi.llm.texts import (
    SLICE_BYTES,
    Texts,
    select_id_and_text,
    list_column,
    map_texts,
    normalize_text,
)

_NUM_SUBTABLES = 4
_CELL_DTYPE = np.dtype([("count", "<i4"), ("digest", "<u8"), ("check", "<u4")])

_COMPARISON_SCHEMA = "fingerprint: string, likeness: double, removed: array<bigint>, added: array<bigint>, cells: bigint"


@dataclass(frozen=True)
class _Entries:
    """Digests, each with its table index and the sign of its contribution to the cell counts."""

    tables: np.ndarray
    digests: np.ndarray
    signs: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Entries":
        digests = [hash_paragraphs(text) for text in texts.to_pylist()]
        flat = np.array([digest for row in digests for digest in row], np.int64).view(
            np.uint64
        )
        return cls(
            owners(lengths_to_offsets([len(row) for row in digests])),
            flat,
            np.ones(len(flat), np.int32),
        )

    def sketch(self, table_ids: np.ndarray, cells: int) -> np.ndarray:
        """Build a table with ``cells`` cells for each of ``table_ids``, which must be in ascending order."""
        mask = np.isin(self.tables, table_ids)
        tables = np.zeros((len(table_ids), cells), _CELL_DTYPE)
        _Entries(
            table_ids.searchsorted(self.tables[mask]),
            self.digests[mask],
            self.signs[mask],
        ).add_to(tables)
        return tables

    def add_to(self, tables: np.ndarray) -> None:
        width = tables.shape[1] // _NUM_SUBTABLES
        checksums = _checksum(self.digests)
        hashes = self.digests
        for subtable in range(_NUM_SUBTABLES):
            hashes = mix_bits(hashes + GOLDEN)
            cell_idx = self.tables, subtable * width + (
                hashes % np.uint64(width)
            ).astype(np.int64)
            np.add.at(tables["count"], cell_idx, self.signs)
            np.bitwise_xor.at(tables["digest"], cell_idx, self.digests)
            np.bitwise_xor.at(tables["check"], cell_idx, checksums)


def hash_paragraphs(text: str) -> list[int]:
    """Return the signed XXH64 of each paragraph, seeded with the number of identical paragraphs before it."""
    seen, digests = Counter(), []
    for paragraph in filter(None, map(str.strip, text.split("\n"))):
        digests.append(
            int.from_bytes(
                xxhash.xxh64_digest(paragraph.encode(), seen[paragraph]), signed=True
            )
        )
        seen[paragraph] += 1
    return digests


def fingerprint_documents(
    docs: DataFrame,
    versions: Sequence[str] = (),
    carry: Sequence[str] = (),
    cells: int = 32,
) -> DataFrame:
    """Fingerprint the full text of each document and optionally compare it with other versions.

    Returns ``doc_id``, the passthrough columns in ``carry``, and ``fingerprint``, a Base64-encoded table of ``cells``
    cells. Each column in ``versions`` holds another text to compare with the row's text. It is returned as a struct of
    that version's ``fingerprint``, its ``removed`` and ``added`` digests, the number of ``cells`` needed to decode
    them, and ``likeness``, the Jaccard similarity of the two texts' paragraphs.

    Null is treated as empty text, and two texts without paragraphs have a similarity of 1. Duplicate rows and rows
    with a null id are processed like any other, and other columns are ignored. Does not shuffle.
    """
    if cells < _NUM_SUBTABLES or cells % _NUM_SUBTABLES:
        raise ValueError(
            f"The number of cells must be a positive multiple of {_NUM_SUBTABLES}, not {cells}"
        )
    version_ids = range(len(versions))

    def compute_fingerprints(texts: Texts) -> dict:
        base = _Entries.of(texts.rows["text"])
        others = (_Entries.of(texts.rows[f"version{n}"]) for n in version_ids)
        comparisons = {
            f"compared{n}": _compare(base, other, len(texts), cells)
            for n, other in enumerate(others)
        }
        return {
            "fingerprint": _encode(base.sketch(np.arange(len(texts)), cells))
        } | comparisons

    text_df = select_id_and_text(
        docs,
        *(named(name).alias(f"carried{n}") for n, name in enumerate(carry)),
        *(
            normalize_text(named(name)).alias(f"version{n}")
            for n, name in enumerate(versions)
        ),
    )
    schema = ", ".join(
        [
            "fingerprint string",
            *(f"compared{n} struct<{_COMPARISON_SCHEMA}>" for n in version_ids),
        ]
    )
    return map_texts(
        text_df,
        compute_fingerprints,
        schema,
        4 * SLICE_BYTES,
        [f"version{n}" for n in version_ids],
    ).select(
        "doc_id",
        *(F.col(f"carried{n}").alias(name) for n, name in enumerate(carry)),
        "fingerprint",
        *(F.col(f"compared{n}").alias(name) for n, name in enumerate(versions)),
    )


def subtract_fingerprints(old: str, new: str) -> tuple[list[int], list[int]] | None:
    """Return the digests removed and added between two stored fingerprints, or None if they are too small to decode."""
    old_table, new_table = (
        np.frombuffer(base64.b64decode(text), _CELL_DTYPE)[None] for text in (old, new)
    )
    diff, decoded = _peel(_subtract(old_table, new_table))
    digests = diff.digests.view(np.int64)
    return (
        (
            sorted(digests[diff.signs > 0].tolist()),
            sorted(digests[diff.signs < 0].tolist()),
        )
        if decoded[0]
        else None
    )


def _compare(old: _Entries, new: _Entries, n_rows: int, cells: int) -> pa.Array:
    pending = np.arange(n_rows)
    cells_used = np.zeros(n_rows, np.int64)
    attempts = []
    fingerprints = _encode(new.sketch(pending, cells))
    while len(pending):
        diff, decoded = _peel(
            _subtract(old.sketch(pending, cells), new.sketch(pending, cells))
        )
        recovered = np.stack(
            [pending[diff.tables], diff.digests.view(np.int64), diff.signs]
        )
        attempts.append(recovered[:, decoded[diff.tables]])
        cells_used[pending] = cells
        pending, cells = pending[~decoded], 2 * cells
    recovered = np.concatenate(attempts, axis=1)
    row, digests, signs = recovered[:, np.lexsort(recovered[1::-1])]
    n_old, n_removed, n_added = (
        np.bincount(ids, minlength=n_rows)
        for ids in (old.tables, row[signs > 0], row[signs < 0])
    )
    fields = {
        "fingerprint": fingerprints,
        "likeness": np.divide(
            n_old - n_removed,
            n_old + n_added,
            out=np.ones(n_rows),
            where=n_old + n_added > 0,
        ),
        "removed": list_column(digests[signs > 0], lengths_to_offsets(n_removed)),
        "added": list_column(digests[signs < 0], lengths_to_offsets(n_added)),
        "cells": cells_used,
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _subtract(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    difference = old.copy()
    difference["count"] -= new["count"]
    difference["digest"] ^= new["digest"]
    difference["check"] ^= new["check"]
    return difference


def _peel(tables: np.ndarray) -> tuple[_Entries, np.ndarray]:
    """Peel all recoverable digests from the tables in place. Return them and a mask of fully decoded tables."""
    peeled = []
    # Each iteration empties at least one cell in every table where decoding has not stalled.
    for _ in range(tables.shape[1] + 1):
        is_pure = (np.abs(tables["count"]) == 1) & (
            _checksum(tables["digest"]) == tables["check"]
        )
        table_ids = np.nonzero(is_pure)[0]
        cells = tables[is_pure]
        unique_idx = np.unique(
            mix_bits(cells["digest"]) + table_ids.astype(np.uint64), return_index=True
        )[1]
        peeled.append(
            (
                table_ids[unique_idx],
                cells["digest"][unique_idx],
                cells["count"][unique_idx],
            )
        )
        if not len(unique_idx):
            break
        _Entries(
            table_ids[unique_idx],
            cells["digest"][unique_idx],
            -cells["count"][unique_idx],
        ).add_to(tables)
    return _Entries(*map(np.concatenate, zip(*peeled))), ~tables.view(np.uint8).any(
        axis=1
    )


def _checksum(digests: np.ndarray) -> np.ndarray:
    return mix_bits(~digests).astype(np.uint32)


def _encode(tables: np.ndarray) -> pa.Array:
    return pa.array(
        [base64.b64encode(table.tobytes()).decode() for table in tables], pa.string()
    )
