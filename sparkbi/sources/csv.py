"""Readers for CSV files with a header, in the dialect used by the exports."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkbi.functions.csv_text import CSV_DIALECT
from sparkbi.settings import get_shuffle_partitions
from sparkbi.task_storage import resolve_filesystem

_READ_BUFFER_BYTES = 1024 * 1024


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an exported CSV losslessly, failing on any header or value that doesn't match ``schema``.

    An empty field is null and ``""`` is an empty string. Spark distinguishes them only if ``nullValue``
    is something else, so it is set to a random sentinel that appears in no file.
    """
    options = {
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "nullValue": uuid4().hex,
        # This defaults to the NUL character, which would then be stripped from quoted values.
        "charToEscapeQuoteEscaping": '"',
    }
    return (
        spark.read.schema(schema)
        .options(**CSV_DIALECT, **options)
        .csv(path, header=True, recursiveFileLookup=True)
    )


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read external CSV files, such as a downloaded view or sheet, inferring the schema from all rows."""
    return spark.read.csv(
        path, header=True, escape='"', multiLine=True, inferSchema=True
    )


def read_raw_records(files: DataFrame, root_uri: str) -> DataFrame:
    """Read each ``path`` in ``files`` into rows of ``path``, zero-based ``record_no`` and raw ``record`` bytes.

    Unlike Spark's readers, this also opens hidden files and those with a colon in their name.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"]):
            filesystem, root = resolve_filesystem(root_uri)
            offset = 0
            for records in filter(
                None, _iter_record_batches(filesystem, f"{root}/{path}")
            ):
                indices = np.arange(offset, offset + len(records))
                offset = offset + len(records)
                yield pa.record_batch(
                    {
                        "path": pa.repeat(path, len(records)),
                        "record_no": indices,
                        "record": records,
                    }
                )

    repartitioned = files.select("path").repartition(
        get_shuffle_partitions(files.sparkSession), "path"
    )
    return repartitioned.mapInArrow(
        read_partition, "path string, record_no bigint, record binary"
    )


def scan_record_boundaries(
    filesystem: fs.FileSystem, path: str
) -> Iterator[tuple[bytes, np.ndarray]]:
    """Stream a file of any size in blocks, yielding each block with the offsets of its unquoted newlines."""
    quote_count = 0
    with filesystem.open_input_stream(path, compression=None) as stream:
        while block := stream.read(_READ_BUFFER_BYTES):
            data = np.frombuffer(block, np.uint8)
            quotes, line_ends = np.flatnonzero(data == ord('"')), np.flatnonzero(
                data == ord("\n")
            )
            yield block, line_ends[
                (quote_count + np.searchsorted(quotes, line_ends)) % 2 == 0
            ]
            quote_count += len(quotes)


def _iter_record_batches(filesystem: fs.FileSystem, path: str) -> Iterator[list[bytes]]:
    remainder = b""
    for block, record_ends in scan_record_boundaries(filesystem, path):
        buffer, bounds = remainder + block, [
            -1,
            *(record_ends + len(remainder)).tolist(),
        ]
        yield [buffer[prev_end + 1 : end] for prev_end, end in pairwise(bounds)]
        remainder = buffer[bounds[-1] + 1 :]
    yield [remainder] if remainder else []
