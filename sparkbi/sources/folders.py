"""Directory readers that match the schemas of the ``file_lines``, ``config_files`` and ``bucket_objects`` tables."""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.operators.joins import Lookup, join_lookup
from sparkbi.sources.tables import read_table
from sparkbi.storage import Location
from sparkbi.task_storage import resolve_filesystem
from sparkbi.workspace import materialize, materialize_with_metrics

_ENTRY_COLUMNS = (
    "path string, size_bytes bigint, updated_at timestamp_ntz, is_folder boolean"
)


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read all UTF-8 files under a directory into rows of ``file_name``, zero-based ``line_no`` and ``line_text``.

    A large file is read as several splits in parallel. IDs are consecutive within a split, so the line counts of
    the preceding splits convert them to line numbers without shuffling the text.
    """
    lines = materialize(
        spark.read.text(directory, recursiveFileLookup=True).select(
            relative_path(spark, directory).alias("file_name"),
            F.col("_metadata.file_block_start").alias("range_start"),
            F.monotonically_increasing_id().alias("id"),
            F.col("value").alias("line_text"),
        )
    )
    split_offsets = (
        lines.groupBy("file_name", "range_start")
        .agg(F.count("*").alias("length"), F.min("id").alias("first_id"))
        .selectExpr(
            "file_name",
            "range_start",
            "sum(length) OVER (PARTITION BY file_name ORDER BY range_start) - length - first_id AS shift",
        )
    )
    lines_with_offsets = join_lookup(
        lines, Lookup.of(split_offsets), ["file_name", "range_start"]
    )
    return lines_with_offsets.selectExpr(
        "file_name", "id + shift AS line_no", "line_text"
    )


def read_file_lines(
    spark: SparkSession, data_dir: str, folder: str, files_dir: str | None = None
) -> DataFrame:
    """Read lines from ``files_dir`` if given, otherwise from the ``file_lines`` table filtered to ``folder``."""
    if files_dir:
        return read_lines(spark, files_dir)
    return (
        read_table(spark, data_dir, "file_lines")
        .where(F.col("folder") == folder)
        .drop("folder")
    )


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list files without reading them, returning relative ``path``, ``size_bytes`` and ``updated_at``.

    Spark's file sources would hold the whole listing on the driver, and they skip empty and hidden files,
    which audits need. Executors therefore list the directory one level at a time, and fail if they can't access it.
    """
    root = Location(spark, directory)
    if not root.exists():
        return spark.createDataFrame([], _ENTRY_COLUMNS).drop("is_folder").limit(0)
    list_level = partial(_list_children, root=root.uri)
    dirs = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    files_by_level = []
    while True:
        children = dirs.mapInArrow(list_level, _ENTRY_COLUMNS)
        entries, metrics = materialize_with_metrics(
            children, folders=F.count_if("is_folder")
        )
        files_by_level.append(entries.where("NOT is_folder").drop("is_folder"))
        if not metrics["folders"]:
            return reduce(DataFrame.union, files_by_level)
        num_partitions = min(metrics["folders"], spark.sparkContext.defaultParallelism)
        dirs = (
            entries.where("is_folder")
            .selectExpr("concat(path, '/') AS path")
            .repartition(num_partitions, "path")
        )


def list_objects(
    spark: SparkSession, directory: str, bucket: str | None = None
) -> DataFrame:
    """List the objects in the bucket rooted at ``directory``. If ``bucket`` is None, each subdirectory is a bucket."""
    parts = (
        F.split("path", "/", 2) if bucket is None else F.array(F.lit(bucket), "path")
    )
    return (
        list_files(spark, directory)
        .select(
            F.get(parts, 1).alias("object_name"),
            parts[0].alias("bucket_name"),
            "size_bytes",
            "updated_at",
        )
        .where("object_name IS NOT NULL")
    )


def read_objects(
    spark: SparkSession, data_dir: str, storage_dir: str | None = None
) -> DataFrame:
    """List the objects under ``<storage_dir>/<bucket>/`` if given, otherwise read the ``bucket_objects`` table."""
    return (
        list_objects(spark, storage_dir)
        if storage_dir
        else read_table(spark, data_dir, "bucket_objects")
    )


def read_config_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read ``.json`` files under ``<directory>/<job kind>/``, even empty ones: ``file_path, job_kind, body``."""
    contents = spark.read.text(
        directory, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    empty = list_files(spark, directory).where(
        "size_bytes = 0 AND endswith(path, '.json')"
    )
    files = empty.selectExpr("path", "'' AS body").union(
        contents.select(relative_path(spark, directory), "value")
    )
    return files.selectExpr(
        "path AS file_path", "substring_index(path, '/', 1) AS job_kind", "body"
    )


def relative_path(spark: SparkSession, directory: str) -> Column:
    """Return each row's file path relative to ``directory``. Spark reports a URI, where ``+`` is not a space."""
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return F.substr(path, F.lit(len(Location(spark, directory).uri.rstrip("/")) + 2))


def _list_children(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root_path = resolve_filesystem(root)
    for batch in batches:
        for directory in batch["path"].to_pylist():
            entries = filesystem.get_file_info(
                fs.FileSelector(f"{root_path}/{directory}", allow_not_found=True)
            )
            columns = {
                "path": pa.array(
                    [directory + entry.base_name for entry in entries],
                    batch["path"].type,
                ),
                "size_bytes": pa.array([entry.size for entry in entries], pa.int64()),
                "updated_at": pa.array(
                    [entry.mtime for entry in entries], pa.timestamp("us")
                ),
                "is_folder": pa.array(
                    [entry.type == fs.FileType.Directory for entry in entries],
                    pa.bool_(),
                ),
            }
            yield pa.record_batch(columns)
