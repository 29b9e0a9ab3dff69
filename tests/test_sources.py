import os
from datetime import datetime
from itertools import product
from types import SimpleNamespace

import pyarrow as pa
import pytest

from sparkbi.sinks.tables import save_csv
from sparkbi.sources.csv import read_csv, read_inferred_csv
from sparkbi.sources.folders import list_objects, read_config_files, read_lines
from sparkbi.workspace import materialize, get_checkpoint_dir
from tests.support import collect_sorted, spark_settings, write_folder


def test_line_numbers_are_continuous_across_input_splits(spark, tmp_path):
    lines = [f"línea {n}" if n % 9 else "" for n in range(2000)]
    input_dir = write_folder(
        tmp_path / "in put",
        {"a+b %20.csv": "\n".join(lines), "sub/é.csv": "x\r\ny\r\n"},
    )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        assert collect_sorted(read_lines(spark, input_dir)) == [
            *(("a+b %20.csv", n, text) for n, text in enumerate(lines)),
            ("sub/é.csv", 0, "x"),
            ("sub/é.csv", 1, "y"),
        ]


def test_config_reader_loads_only_json_files(spark, tmp_path):
    files = {
        "workbook/a.json": "{\n}",
        "workbook/a.json.bak": "{}",
        "dashboard/b.JSON": "{}",
        "dashboard/empty.json": "",
    }
    assert collect_sorted(read_config_files(spark, write_folder(tmp_path, files))) == [
        ("dashboard/empty.json", "dashboard", ""),
        ("workbook/a.json", "workbook", "{\n}"),
    ]


def test_objects_are_listed_with_size_and_utc_time(spark, tmp_path):
    storage_dir = write_folder(
        tmp_path,
        {"b/mail/a.csv": "abc", "b/mail/.csv": "", "b/x/_y/z/deep": "d", "loose": ""},
    )
    os.utime(f"{storage_dir}/b/mail/a.csv", (86_400, 86_400))
    with spark_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        objects = collect_sorted(list_objects(spark, storage_dir))
    assert [row[:3] for row in objects] == [
        ("mail/.csv", "b", 0),
        ("mail/a.csv", "b", 3),
        ("x/_y/z/deep", "b", 1),
    ]
    assert objects[1][3] == datetime(1970, 1, 2)
    assert collect_sorted(
        list_objects(spark, f"{storage_dir}/b/x", "named"), "bucket_name", "object_name"
    ) == [("named", "_y/z/deep")]
    assert collect_sorted(list_objects(spark, f"{storage_dir}/nowhere")) == []


def test_listing_fails_when_executors_cannot_reach_directory(spark, tmp_path, mounted):
    with pytest.raises(Exception, match="StoreUnreachable"):
        list_objects(spark, mounted(write_folder(tmp_path, {"b/mail/a.csv": "abc"})))


def test_csv_round_trip_preserves_special_characters(spark, target):
    characters = ',"\r\n \t\\#a\0\N{ZERO WIDTH NO-BREAK SPACE}'
    values = [
        None,
        *(
            "".join(chars)
            for length in range(5)
            for chars in product(characters, repeat=length)
        ),
    ]
    df = spark.createDataFrame(pa.table({"first": values, "last": values}))
    assert collect_sorted(
        read_csv(spark, save_csv(df, target, "texts"), df.schema)
    ) == collect_sorted(df)


def test_single_column_csv_retains_null_rows(spark, target):
    df = spark.sql("SELECT * FROM VALUES (1), (NULL) AS numbers(n)")
    assert collect_sorted(
        read_csv(spark, save_csv(df, target, "numbers"), "n string")
    ) == [("",), ("1",)]


def test_infers_schema_of_external_csv_files(spark, tmp_path):
    input_dir = write_folder(
        tmp_path, {"view.csv": 'Zone,Seats,Rating\r\n"a ""b""\r\nc",1,2\r\nd,,2.5\r\n'}
    )
    view_df = read_inferred_csv(spark, input_dir)
    assert view_df.dtypes == [
        ("Zone", "string"),
        ("Seats", "int"),
        ("Rating", "double"),
    ]
    assert collect_sorted(view_df, "Seats", "Rating") == [(None, 2.5), (1, 2.0)]


def test_materialize_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert get_checkpoint_dir(spark) == checkpoint_dir
    assert (
        checkpoint_dir
        in materialize(spark.range(3))
        ._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
