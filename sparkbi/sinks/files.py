"""Write many files with exact names in a single pass.

Spark's built-in writers generate their own file names, but partners and mail jobs expect names derived from the data.
Here Spark shuffles, sorts and renders the lines, and tasks stream them into a staging directory. Files are moved to
their final paths only after all of them have been verified, so neither a lost executor nor an aborted run
leaves a partial file behind.

A large file is written in chunks by many tasks, and one task then concatenates the chunks. Each path is therefore
a single file, regardless of size. If executors can't access the target, the export fails and publishes nothing.
"""

import logging
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkbi.functions.csv_text import struct_to_csv
from sparkbi.operators.joins import Lookup, join_lookup
from sparkbi.settings import ROWS_PER_CHUNK
from sparkbi.sinks.task_writer import TaskWriter
from sparkbi.storage import ManagedFolder
from sparkbi.workspace import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

# Below these row and file counts, the overhead of an extra task outweighs the gain in parallelism.
_MIN_CHUNK_ROWS = 20_000
_FILES_PER_TASK = 200


class ExportMismatch(RuntimeError):
    """Raised when a written file's record count differs from the planned count."""


def write_files(
    lines: DataFrame,
    files: DataFrame,
    target: str,
    order_by: Sequence[str] = (),
    position: str | None = None,
    is_csv: bool = True,
    strict: bool = True,
    shuffle: bool = True,
) -> DataFrame:
    """Write each planned file under ``target``, overwriting any existing file with the same name.

    Args:
        lines: ``path`` and ``line``, which is a string with no line terminator or a struct to write as a CSV record.
            Lines whose path isn't in ``files`` are dropped.
        files: the export plan, one row per ``path`` with its ``header`` (null for none) and expected ``row_count``.
        order_by: sort columns that uniquely identify each line within a file.
        position: alternative to ``order_by``; a column with each line's zero-based index within its file.
        is_csv: whether to treat newlines inside quotes as part of the record.
        strict: whether a row count mismatch fails the export before anything is published, or skips only that file.
        shuffle: whether to repartition the lines by file first. For a few large, unordered files it is
            cheaper for each task to write its own input partition.

    Returns:
        One write result per file: ``path``, ``stored_as``, ``row_count``, ``size_bytes``, ``verified``.
    """
    if not shuffle and (order_by or position):
        raise ValueError("Lines can't be put in order without a shuffle")
    staging = ManagedFolder(lines.sparkSession, target, "_staging-")
    staging.make_folder()
    try:
        writer = TaskWriter(staging.uri, is_csv)
        plan = _ChunkPlan(files)
        chunked_dfs = (
            plan.cut(lines, order_by, position) if shuffle else plan.leave(lines)
        )
        chunks = reduce(
            DataFrame.union, (writer.stage(_render_csv_lines(df)) for df in chunked_dfs)
        )
        staged, metrics = materialize_with_metrics(
            plan.as_files(chunks), mismatches=F.expr("count_if(NOT verified)")
        )
        if metrics["mismatches"]:
            example = staged.where("NOT verified").first()
            message = f"{example.path} holds {example.row_count} records instead of {example.planned}"
            if strict:
                raise ExportMismatch(message)
            logger.warning(
                "%d files are withheld, among them: %s", metrics["mismatches"], message
            )
        return materialize(writer.publish(staged))
    finally:
        staging.remove()


def _render_csv_lines(chunks: DataFrame) -> DataFrame:
    if not isinstance(chunks.schema["line"].dataType, StructType):
        return chunks
    line = F.col("line")
    return chunks.withColumn("line", F.when(line.isNotNull(), struct_to_csv(line)))


class _ChunkPlan:
    """Splits the planned files into chunks that are small enough to use all cores."""

    def __init__(self, files: DataFrame) -> None:
        spark = files.sparkSession
        self._plan = Lookup.of(
            files.selectExpr("path", "header", "row_count AS planned"),
            files=F.count("*"),
            lines=F.expr("coalesce(sum(planned), 0)"),
            largest=F.expr("coalesce(max(planned), 0)"),
        )
        totals = self._plan.metrics
        target_chunk_rows = totals["lines"] // (
            4 * spark.sparkContext.defaultParallelism
        )
        self._rows = min(
            max(target_chunk_rows, _MIN_CHUNK_ROWS), ROWS_PER_CHUNK.of(spark)
        )
        self._tasks = math.ceil(
            max(totals["lines"] / self._rows, totals["files"] / _FILES_PER_TASK, 2)
        )
        self._file_tasks = max(
            min(self._tasks, totals["files"], spark.sparkContext.defaultParallelism), 2
        )

    def cut(
        self, lines: DataFrame, order_by: Sequence[str], position: str | None
    ) -> list[DataFrame]:
        """Shuffle lines into sorted chunks. At least the first row of each chunk has its file's ``planned`` count."""
        order_by = [position] if position else list(order_by)
        lines = self._planned(lines, order_by)
        num_chunks = f"greatest(ceil(planned / {self._rows}), 1)"
        if self._plan.metrics["largest"] <= self._rows:
            return [self._by_number(lines, order_by)]
        if position:
            return [
                self._by_number(
                    lines, order_by, f"{position} div {self._rows}", num_chunks
                )
            ]
        if not order_by:
            # Salt the hash with the input partition ID so that duplicate lines are also spread across chunks.
            return [
                self._by_number(
                    lines, order_by, "xxhash64(line, spark_partition_id())", num_chunks
                )
            ]
        is_large = F.col("planned") > self._rows
        range_partitioned = lines.where(is_large).repartitionByRange(
            self._tasks, "path", *order_by
        )
        return [
            self._by_number(lines.where(~is_large), order_by),
            _chunk_by_partition(range_partitioned, order_by),
        ]

    def leave(self, lines: DataFrame) -> list[DataFrame]:
        """Chunk without repartitioning: each file gets a header chunk, then one chunk per input partition."""
        headers = self._plan.rows.selectExpr("*", "0L AS chunk", "string(NULL) AS line")
        return [headers, _chunk_by_partition(self._planned(lines, ()), ())]

    def as_files(self, staged_chunks: DataFrame) -> DataFrame:
        """Aggregate staged chunks by file and verify each file's row count against the plan."""
        return (
            staged_chunks.repartition(self._file_tasks, "path")
            .groupBy("path")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(chunk, draft))).draft AS drafts"
                ),
                F.max("planned").alias("planned"),
                F.sum("draft_records").alias("row_count"),
                F.sum("draft_bytes").alias("size_bytes"),
            )
            .selectExpr("*", "row_count = planned AS verified")
        )

    def _planned(self, lines: DataFrame, order_by: Sequence[str]) -> DataFrame:
        return join_lookup(
            lines.select("path", "line", *order_by),
            self._plan.select("path", "planned"),
            ["path"],
        )

    def _by_number(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        key: str = "0L",
        num_chunks: str = "1",
    ) -> DataFrame:
        """Repartition by chunk. Each starts with a marker row with no line, which also ensures empty files exist."""
        body = df.selectExpr(
            "* EXCEPT (planned)", f"pmod({key}, {num_chunks}) AS chunk"
        )
        marker_rows = self._plan.rows.selectExpr(
            "*", f"explode(sequence(0L, {num_chunks} - 1)) AS chunk"
        )
        return (
            marker_rows.withColumn("header", F.expr("if(chunk = 0, header, NULL)"))
            .unionByName(body, allowMissingColumns=True)
            .repartition(self._tasks, "path", "chunk")
            .selectExpr("*", "xxhash64(path, chunk) AS chunk_id")
            .sortWithinPartitions(
                "chunk_id", "path", "chunk", F.expr("planned IS NULL"), *order_by
            )
        )


def _chunk_by_partition(lines: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Assign one chunk per file and partition, numbered from 1 to follow the header chunk."""
    sorted_lines = lines.sortWithinPartitions(F.xxhash64("path"), "path", *order_by)
    return sorted_lines.selectExpr(
        "*", "spark_partition_id() + 1L AS chunk", "string(NULL) AS header"
    )
