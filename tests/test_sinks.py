import os
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sparkbi.sinks.file_names import to_storage_path
from sparkbi.sinks.files import ExportMismatch, write_files
from sparkbi.sinks.manifests import save_manifest
from sparkbi.sinks.merged_table import MergedTable
from sparkbi.sinks.tables import save_table
from sparkbi.sinks.task_writer import TaskWriter
from sparkbi.task_storage import StoreUnreachable
from tests.support import (
    list_output_files,
    read_csv_records,
    collect_sorted,
    spark_settings,
    read_stored_rows,
    write_folder,
)

SMALL_CHUNKS = {"spark.sparkbi.rowsPerChunk": 100}
ORDERING_OPTIONS = [{}, {"shuffle": False}, {"order_by": ["id"]}, {"position": "id"}]


@pytest.fixture(params=["tasks", "hadoop"])
def address(request, target, mounted):
    """Return the target as a local path or as a URI accessible only through Hadoop."""
    return target if request.param == "tasks" else mounted(target)


def make_file_plan(spark, **row_counts):
    files = {
        "path": [f"{name}.csv" for name in row_counts],
        "row_count": list(row_counts.values()),
    }
    return spark.createDataFrame(pa.table(files)).withColumn("header", F.lit("n"))


def list_non_checksum_names(folder):
    return sorted(name for name in os.listdir(folder) if not name.endswith(".crc"))


def numbers(spark, num_rows, path_expr="'hot.csv'"):
    return spark.range(0, num_rows, numPartitions=8).selectExpr(
        f"{path_expr} AS path", "id", "struct(id) AS line"
    )


def test_writes_exact_file_names_and_headers_for_empty_files(spark, target):
    lines_df = numbers(spark, 25_000, "if(id < 3, 'unplanned.csv', 'hot.csv')")
    manifest_df = write_files(
        lines_df, make_file_plan(spark, hot=24_997, empty=0), target, order_by=["id"]
    )
    assert list_non_checksum_names(target) == ["empty.csv", "hot.csv"]
    assert Path(target, "empty.csv").read_text() == "n\n"
    assert read_csv_records(f"{target}/hot.csv") == [
        ["n"],
        *([str(n)] for n in range(3, 25_000)),
    ]
    assert collect_sorted(manifest_df, "stored_as", "size_bytes") == [
        (name, Path(target, name).stat().st_size) for name in list_output_files(target)
    ]


@pytest.mark.parametrize("order", ORDERING_OPTIONS, ids=str)
def test_merges_chunks_into_one_file_per_path(spark, target, order):
    lines_df = numbers(spark, 1000).union(numbers(spark, 30, "'small.csv'"))
    with spark_settings(spark, SMALL_CHUNKS):
        manifest_df = write_files(
            lines_df,
            make_file_plan(spark, hot=1000, small=30, empty=0),
            target,
            **order,
        )
    assert sorted(os.listdir(target)) == ["empty.csv", "hot.csv", "small.csv"]
    for path, row_count, size_bytes in collect_sorted(
        manifest_df, "path", "row_count", "size_bytes"
    ):
        header, *records = read_csv_records(f"{target}/{path}")
        written_ids = [int(record[0]) for record in records]
        assert (header, size_bytes) == (["n"], Path(target, path).stat().st_size)
        assert (
            written_ids if order in ORDERING_OPTIONS[2:] else sorted(written_ids)
        ) == list(range(row_count))


def test_write_fails_without_output_when_executors_cannot_reach_target(
    spark, target, mounted
):
    with pytest.raises(PySparkException, match=StoreUnreachable.__name__):
        write_files(numbers(spark, 3), make_file_plan(spark, hot=3), mounted(target))
    assert os.listdir(target) == []


def test_rerun_overwrites_output_and_reports_stale_files(spark, target):
    write_folder(Path(target), {"foreign.csv": "kept"})
    for row_counts in [{"hot": 300, "first": 0}, {"hot": 5, "second": 0}, {"hot": 2}]:
        with spark_settings(spark, SMALL_CHUNKS):
            manifest_df = write_files(
                numbers(spark, row_counts["hot"]),
                make_file_plan(spark, **row_counts),
                target,
                position="id",
            )
        save_manifest(manifest_df, target, "files")
    assert read_csv_records(f"{target}/hot.csv") == [["n"], ["0"], ["1"]]
    assert read_stored_rows(target, "_reports/files", "stored_as") == [("hot.csv",)]
    assert read_stored_rows(target, "_reports/files_outdated") == [
        ("first.csv",),
        ("second.csv",),
    ]
    assert Path(target, "foreign.csv").read_text() == "kept"


def test_row_count_mismatch_aborts_when_strict_and_skips_file_otherwise(spark, target):
    lines_df = numbers(spark, 4, "if(id = 0, 'good.csv', 'short.csv')")
    file_plan_df = make_file_plan(spark, good=1, short=9)
    with pytest.raises(ExportMismatch, match="short.csv holds 3 records instead of 9"):
        write_files(lines_df, file_plan_df, target)
    assert list_non_checksum_names(target) == []
    manifest_df = write_files(lines_df, file_plan_df, target, strict=False)
    assert collect_sorted(manifest_df, "path", "verified") == [
        ("good.csv", True),
        ("short.csv", False),
    ]
    assert list_non_checksum_names(target) == ["good.csv"]


@pytest.mark.parametrize("chunk_rows", [2, 5])
def test_task_retries_are_idempotent(spark, target, monkeypatch, chunk_rows):
    def fail_after_first_attempt(method):
        def wrapper(writer, batches):
            yield from method(writer, batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

        return wrapper

    for name in ("_stage_chunks", "_publish_files"):
        monkeypatch.setattr(
            TaskWriter, name, fail_after_first_attempt(getattr(TaskWriter, name))
        )
    with spark_settings(spark, {"spark.sparkbi.rowsPerChunk": chunk_rows}):
        write_files(
            numbers(spark, 5), make_file_plan(spark, hot=5), target, position="id"
        )
    assert os.listdir(target) == ["hot.csv"]
    assert Path(target, "hot.csv").read_text() == "n\n0\n1\n2\n3\n4\n"


def test_text_output_respects_sort_order_and_allows_empty_files(spark, target):
    lines_df = spark.range(3).selectExpr(
        "'a b.txt' AS path", "-id AS place", """concat(id, '"', chr(10)) AS line"""
    )
    file_plan_df = spark.createDataFrame(
        [("a b.txt", None, 3), ("c.txt", None, 0)],
        "path string, header string, row_count long",
    )
    write_files(lines_df, file_plan_df, target, order_by=["place"], is_csv=False)
    assert [Path(target, name).read_text() for name in list_output_files(target)] == [
        '2"\n\n1"\n\n0"\n\n',
        "",
    ]


def test_preserves_valid_file_names_and_prevents_path_traversal(spark, target):
    valid_paths = [
        "x",
        "a/b",
        "!=a",
        ".:",
        ".%3A",
        "Q3: fees.csv",
        "_mail/x/.hidden",
        "x.part-00001",
        "n" * 255,
        "b/_reports",
    ]
    paths = [
        *valid_paths,
        "../x",
        "/x",
        "./x",
        "a",
        "a/",
        "a//b",
        "nul\0",
        "é" * 200,
        "_reports/m.gz",
    ]
    lines_df = spark.createDataFrame(
        pa.table({"path": paths, "line": [str(n) for n in range(len(paths))]})
    )
    manifest_df = write_files(
        lines_df,
        lines_df.selectExpr("path", "string(NULL) AS header", "1L AS row_count"),
        target,
    )
    storage_paths = dict(collect_sorted(manifest_df, "path", "stored_as"))
    assert os.listdir(Path(target).parent) == [Path(target).name]
    assert [path for path in paths if storage_paths[path] == path] == valid_paths
    assert [Path(target, storage_paths[path]).read_text() for path in paths] == [
        f"{n}\n" for n in range(len(paths))
    ]


def test_storage_paths_are_unique_and_stay_within_target():
    parts = [
        ".",
        "/",
        "!",
        ":",
        "_reports",
        "a",
        to_storage_path("..", "file:/"),
        to_storage_path("a", "file:/", True),
    ]
    paths = {
        "".join(path) for length in range(5) for path in product(parts, repeat=length)
    }
    storage_paths = [
        to_storage_path(path, "hdfs://cluster/", is_folder)
        for path in paths
        for is_folder in (False, True)
    ]
    assert len(set(storage_paths)) == len(storage_paths)
    assert all(
        part not in ("", ".", "..") and ":" not in part
        for storage_path in storage_paths
        for part in storage_path.split("/")
    )


def test_s3_paths_allow_colons_and_long_segments():
    assert to_storage_path(f"a:b/{'n' * 300}", "s3a://bucket/") == f"a:b/{'n' * 300}"


@pytest.mark.parametrize("name", ["", "../up", "a*"])
def test_save_table_rejects_invalid_names(spark, target, name):
    with pytest.raises(ValueError):
        save_table(spark.range(1), target, name)


def open_counts_table(spark, target):
    return MergedTable(
        spark,
        target,
        "id long, n long",
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        2,
    )


def make_unit_counts(spark, num_keys):
    return spark.range(num_keys).selectExpr("id", "1L AS n")


def test_merged_table_upsert_is_idempotent_and_recovers_from_failure(spark, address):
    table = open_counts_table(spark, address)
    assert collect_sorted(table.read()) == []
    table.upsert(0, make_unit_counts(spark, 1))
    with pytest.raises(PySparkException):
        table.upsert(
            1,
            make_unit_counts(spark, 2).withColumn(
                "n", F.raise_error("stopped").cast("long")
            ),
        )
    table = open_counts_table(spark, address)
    assert (table.step, collect_sorted(table.read())) == (0, [(0, 1)])
    for step in (0, 1, 1):
        table.upsert(step, make_unit_counts(spark, 2))
    assert collect_sorted(table.read()) == [(0, 2), (1, 1)]
    with pytest.raises(ValueError, match="checkpoint"):
        table.upsert(0, make_unit_counts(spark, 2))


def test_compaction_preserves_rows_and_deletes_only_current_run_parts(spark, target):
    open_counts_table(spark, target).upsert(0, make_unit_counts(spark, 1))
    previous_parts = set(os.listdir(f"{target}/parts"))
    table = open_counts_table(spark, target)
    for step in range(1, 11):
        table.upsert(step, make_unit_counts(spark, 1))
    reloaded_df = open_counts_table(spark, target).read()
    assert collect_sorted(reloaded_df) == [(0, 11)]
    # The 11 steps are compacted into parts of 8, 2 and 1. The last compaction's two inputs remain on disk.
    assert len({Path(file).parent for file in reloaded_df.inputFiles()}) == 3
    remaining_parts = set(os.listdir(f"{target}/parts"))
    assert (
        previous_parts < remaining_parts
        and len(remaining_parts - previous_parts) == 3 + 2
    )
