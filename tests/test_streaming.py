"""Arrival order, batch boundaries and stops must not change what a stream ends up with."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sparkbi.sinks.merged_table import MergedTable
from sparkbi.streaming.deliveries import (
    open_profile_table,
    stream_delivery_confirmations,
    stream_delivery_failures,
    stream_profile_upsert,
)
from sparkbi.streaming.exports import stream_fragment_export
from sparkbi.streaming.measures import stream_measure_pivot
from sparkbi.streaming.readiness import stream_table_readiness
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.rows import line, measures, make_user
from tests.support import (
    assert_matches_sql,
    list_output_files,
    read_csv_records,
    collect_sorted,
    spark_settings,
    stop_at_call,
    read_stored_rows,
)

INPUTS = {
    stream_table_readiness: ["status_polls"],
    stream_fragment_export: ["settlement_lines"],
    stream_profile_upsert: ["user_attributes"],
    stream_delivery_failures: ["delivery_log"],
    stream_measure_pivot: ["view_measures"],
    stream_delivery_confirmations: ["user_attributes", "delivery_log"],
}
TABLES_WITH_DUPLICATES = ("settlement_lines", "delivery_log")


@pytest.mark.parametrize("job", INPUTS, ids=lambda job: job.__name__)
def test_shuffled_batches_and_stops_change_nothing(
    spark, data_root, tables, target, job
):
    rng = random.Random(5)
    arrivals = {}
    for name in INPUTS[job]:
        rows = (
            pq.read_table(data_root / "sf0.001" / f"{name}.parquet").to_pylist()
            + EDGE_CASE_TABLES[name]
        )
        rows += rng.sample(rows, 100) if name in TABLES_WITH_DUPLICATES else []
        arrivals[name] = rng.sample(rows, len(rows))

    def arrive(part):
        for name, rows in arrivals.items():
            data_dir = tables.add(name, rows[part::4])
        return data_dir

    with stop_at_call(MergedTable, "upsert", 1):
        job(spark, arrive(0), target)
    job(spark, arrive(1), target)
    with stop_at_call(MergedTable, "upsert", 1, after=True):
        job(spark, arrive(2), target)
    data_dir = arrive(3)
    # The last files look years older than those that were read before them.
    for name in arrivals:
        os.utime(Path(data_dir, f"{name}.parquet", "4.parquet"), (86_400, 86_400))
    assert_matches_sql(job(spark, data_dir, target), job, data_dir)


def test_a_table_that_is_partitioned_by_day_streams_with_its_days(
    spark, tables, tmp_path, target
):
    users = spark.read.parquet(
        tables.add("user_attributes", [make_user(1, day=1), make_user(2)])
        + "/user_attributes.parquet"
    )
    users.write.partitionBy("table_partition").parquet(
        f"{tmp_path}/user_attributes.parquet"
    )
    profiles = stream_profile_upsert(spark, str(tmp_path), target)
    assert collect_sorted(profiles, "record_id", "table_partition") == [
        (1, date(2022, 9, 13))
    ]
    assert collect_sorted(open_profile_table(spark, target).read()) == collect_sorted(
        profiles
    )


def test_a_stream_that_keeps_running_takes_up_new_files(spark, tables, target):
    data_dir = tables.add("user_attributes", [])
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            stream_profile_upsert, spark, data_dir, target, every="100 milliseconds"
        )
        while not (spark.streams.active or running.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for record_id in (1, 2):
                tables.add("user_attributes", [make_user(record_id)])
                # The first wait may end on a listing that began before the file was there.
                query.processAllAvailable()
                query.processAllAvailable()
                assert collect_sorted(
                    open_profile_table(spark, target).read(), "record_id"
                ) == [(record_id,)]
        finally:
            query.stop()
    assert collect_sorted(running.result(), "record_id") == [(2,)]


def test_each_line_is_written_once_into_its_own_fragment_folder(spark, tables, target):
    tables.add(
        "settlement_lines",
        [line(1, None), line(2, ""), line(3, "(null)"), line(3, "(null)")],
    )
    data_dir = tables.add(
        "settlement_lines",
        [line(1, None), line(4, ""), line(5, "a/b", "c"), line(6, "a", "b/c")],
    )
    with spark_settings(spark, {"spark.sparkbi.bytesPerBatch": 1}):
        with stop_at_call(MergedTable, "upsert", 4):
            stream_fragment_export(spark, data_dir, target)
        stream_fragment_export(spark, data_dir, target)
    written = [
        (int(record[0]), str(Path(name).parent.relative_to("exports/weekly")))
        for name in list_output_files(target)
        for record in read_csv_records(Path(target, name))[1:]
    ]
    assert sorted(written) == [
        (1, "(null)/2022-09-11"),
        (2, "(empty)/2022-09-11"),
        (3, "%28null%29/2022-09-11"),
        (4, "(empty)/2022-09-11"),
        (5, "a%2Fb/c"),
        (6, "a/b%2Fc"),
    ]


@pytest.mark.parametrize(
    ("job", "rows", "report"),
    [
        (stream_profile_upsert, [make_user(0), make_user(1, "")], "rows_without_user"),
        (
            stream_measure_pivot,
            measures((1, "b", "Orders", ""), (1, "b", "Orders", "n/a")),
            "bad_values",
        ),
    ],
)
def test_a_replayed_batch_quarantines_its_rows_once(
    spark, tables, target, job, rows, report
):
    data_dir = tables.add(INPUTS[job][0], rows)
    with stop_at_call(MergedTable, "upsert", 1, after=True):
        job(spark, data_dir, target)
    job(spark, data_dir, target)
    assert [row[0] for row in read_stored_rows(target, f"_reports/{report}")] == [1]
