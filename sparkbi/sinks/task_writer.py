"""Stage and publish named files entirely on the executors."""

import posixpath
import shutil
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame

from sparkbi.sinks.file_names import to_storage_path
from sparkbi.sources.csv import scan_record_boundaries
from sparkbi.task_storage import resolve_filesystem

_STAGED_CHUNK_SCHEMA = "path string, chunk long, planned long, draft string, draft_records long, draft_bytes long"
_WRITE_RESULT_SCHEMA = (
    "path string, stored_as string, row_count long, size_bytes long, verified boolean"
)
_COPY_BUFFER_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class TaskWriter:
    """Streams each chunk to a staging file, counts its records, and later moves or concatenates chunks into place.

    ``staging`` is the URI of an existing directory directly under the target.
    """

    staging: str
    is_csv: bool

    def stage(self, chunks: DataFrame) -> DataFrame:
        """Write sorted chunks to staging files and return one metadata row per chunk."""
        lines = chunks.selectExpr(
            "if(planned IS NULL, NULL, path) AS path",
            "chunk",
            "planned",
            "header",
            "concat(line, chr(10)) AS text",
        )
        return lines.mapInArrow(self._stage_chunks, _STAGED_CHUNK_SCHEMA)

    def publish(self, files: DataFrame) -> DataFrame:
        """Move verified files to their final paths. This operation is idempotent."""
        return files.mapInArrow(self._publish_files, _WRITE_RESULT_SCHEMA)

    def _stage_chunks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        filesystem, staging = resolve_filesystem(self.staging)
        parent_dirs = set()
        for first_row, segments in groupby(
            _split_batches_by_chunk(batches), key=itemgetter(0)
        ):
            # Each task attempt writes its own staging files; only those of the attempt Spark accepts are published.
            name = uuid4().hex
            has_header = first_row["header"] is not None
            num_lines = 0
            chunk_path = f"{staging}/{name}"
            with filesystem.open_output_stream(chunk_path, compression=None) as stream:
                if has_header:
                    stream.write(f"{first_row['header']}\n".encode())
                for _, text, line_count in segments:
                    stream.write(text)
                    num_lines += line_count
            parent_dirs.add(
                posixpath.dirname(to_storage_path(first_row["path"], self.staging))
            )
            metadata = {
                "path": first_row["path"],
                "chunk": first_row["chunk"],
                "planned": first_row["planned"],
                "draft": name,
                "draft_records": (
                    _count_csv_records(filesystem, chunk_path) - has_header
                    if self.is_csv
                    else num_lines
                ),
                "draft_bytes": filesystem.get_file_info(chunk_path).size,
            }
            yield pa.RecordBatch.from_pylist([metadata])
        for parent_dir in parent_dirs - {""}:
            filesystem.create_dir(f"{posixpath.dirname(staging)}/{parent_dir}")

    def _publish_files(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        filesystem, staging = resolve_filesystem(self.staging)
        for batch in batches:
            names = [
                self._publish(filesystem, staging, row) if row["verified"] else None
                for row in batch.to_pylist()
            ]
            write_results = batch.select(
                ["path", "row_count", "size_bytes", "verified"]
            )
            yield write_results.add_column(
                1, "stored_as", pa.array(names, batch["path"].type)
            )

    def _publish(self, filesystem: fs.FileSystem, staging: str, file: dict) -> str:
        target = posixpath.dirname(staging)
        chunk_paths = [f"{staging}/{chunk_name}" for chunk_name in file["drafts"]]
        name = to_storage_path(file["path"], self.staging)
        if filesystem.get_file_info(f"{target}/{name}").type == fs.FileType.Directory:
            name = to_storage_path(file["path"], self.staging, is_folder_too=True)
        try:
            _commit_staged_chunks(
                filesystem, chunk_paths, file["size_bytes"], f"{target}/{name}"
            )
        except OSError:
            already_moved = not filesystem.get_file_info(chunk_paths[0]).is_file
            if not (
                already_moved
                and filesystem.get_file_info(f"{target}/{name}").size
                == file["size_bytes"]
            ):
                raise
        return name


def _split_batches_by_chunk(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.Buffer, int]]:
    """Split batches at chunk boundaries, yielding (first row of the chunk, text, line count) for each segment.

    A row with a null path belongs to the preceding chunk.
    """
    chunk_key = itemgetter("path", "chunk")
    first_row = None
    for batch in filter(len, batches):
        key_changed = pc.or_(
            *(pc.not_equal(column[1:], column[:-1]) for column in chunk_key(batch))
        )
        is_boundary = pc.coalesce(key_changed, batch["path"][1:].is_valid())
        starts = [
            0,
            *(index + 1 for index in pc.indices_nonzero(is_boundary).to_pylist()),
        ]
        for row, start, end in zip(
            batch.take(starts).to_pylist(), starts, [*starts[1:], len(batch)]
        ):
            if first_row is None or (
                row["path"] is not None and chunk_key(row) != chunk_key(first_row)
            ):
                first_row = row
            lines = batch["text"][start:end].drop_null()
            text = pc.binary_join(
                pa.ListArray.from_arrays([0, len(lines)], lines),
                pa.scalar("", lines.type),
            )
            yield first_row, text[0].as_buffer(), len(lines)


def _count_csv_records(filesystem: fs.FileSystem, path: str) -> int:
    return sum(
        len(record_ends) for _, record_ends in scan_record_boundaries(filesystem, path)
    )


def _commit_staged_chunks(
    filesystem: fs.FileSystem, chunk_paths: list[str], size_bytes: int, final_path: str
) -> None:
    """Move a file's staged chunks to ``final_path``, concatenating them first if there are several."""
    if len(chunk_paths) == 1:
        filesystem.move(chunk_paths[0], final_path)
        return
    temp_path = f"{chunk_paths[0]}-{uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as output:
        for chunk_path in chunk_paths:
            with filesystem.open_input_stream(chunk_path, compression=None) as source:
                shutil.copyfileobj(source, output, _COPY_BUFFER_BYTES)
    if filesystem.get_file_info(temp_path).size != size_bytes:
        raise OSError(f"The chunks of {final_path} weren't copied whole")
    filesystem.move(temp_path, final_path)
    for chunk_path in chunk_paths:
        filesystem.delete_file(chunk_path)
