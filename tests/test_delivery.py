import email
import io
import json
import os
from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from sparkbi.delivery import senders
from sparkbi.delivery.bulk import (
    profile_bulk_delivery,
    profile_ndjson_delivery,
    upload_splits,
)
from sparkbi.delivery.outcomes import Delivery, SenderError
from sparkbi.delivery.profiles import attribute_change_delivery, profile_store_upsert
from sparkbi.delivery.recovery import delivery_resume, delivery_retry_rounds
from sparkbi.delivery.rows import (
    attribute_row_delivery,
    profile_patch_delivery,
    selected_user_resend,
    upsert_rows,
)
from sparkbi.storage import Location
from tests.rows import ERROR_RESPONSE, make_call, make_poll, make_user
from tests.support import (
    assert_matches_sql,
    collect_sorted,
    spark_settings,
    stop_at_call,
    read_stored_rows,
)


@pytest.fixture
def loaded(tables):
    tables.add("status_polls", [make_poll(1, "user_attributes")])
    return tables


@pytest.mark.parametrize("job", [attribute_row_delivery, profile_bulk_delivery])
def test_delivery_is_skipped_until_table_is_loaded(spark, tables, target, calls, job):
    data_dir = tables.add("user_attributes", [make_user(1)])
    assert_matches_sql(
        job(spark, data_dir, target, sender=calls.around(senders.stand_in_track)),
        job,
        data_dir,
    )
    assert calls.take("body") == [] and not os.path.exists(target)


def test_row_delivery_continues_after_errors_and_retries_failures_on_restart(
    spark, loaded, target, calls
):
    data_dir = loaded.add(
        "user_attributes", [make_user(1), make_user(2), make_user(3, ""), make_user(4)]
    )
    failing_sender = calls.around(
        senders.stand_in_track, lambda request: request["record_id"] == 2
    )
    first_run_df = attribute_row_delivery(
        spark, data_dir, target, sender=failing_sender
    )
    assert sorted(calls.take("record_id", "body")) == collect_sorted(
        first_run_df, "record_id", "payload"
    )
    assert collect_sorted(first_run_df, "record_id", "ok") == [
        (1, True),
        (2, False),
        (3, False),
        (4, True),
    ]
    assert calls.take("body") == []
    outcomes_df = spark.read.parquet(f"{target}/outcomes/*")
    assert collect_sorted(
        outcomes_df.where("error IS NOT NULL"), "record_id", "error"
    ) == [(2, "ConnectionError: no route")]

    second_run_df = attribute_row_delivery(
        spark, data_dir, target, sender=calls.around(senders.stand_in_track)
    )
    assert sorted(calls.take("record_id")) == [2, 3]
    assert_matches_sql(second_run_df, attribute_row_delivery, data_dir)


def test_single_split_can_be_delivered_before_remaining_splits(
    spark, loaded, target, calls
):
    data_dir = loaded.add("user_attributes", [make_user(n) for n in range(5)])
    sender = calls.around(senders.stand_in_track)
    for only_split, expected in [(1, [4, 5]), (None, [1, 2, 3])]:
        attribute_row_delivery(
            spark, data_dir, target, splits=2, sender=sender, only_split=only_split
        )
        assert sorted(calls.take("row_num")) == expected


def test_delivery_without_key_column_sends_each_row_once(spark, target, calls):
    df = spark.sql("SELECT * FROM VALUES ('b'), ('a'), ('a') AS users(external_id)")
    for _ in range(2):
        outcomes_df = upsert_rows(
            df, f"{target}/rows", calls.around(senders.stand_in_track), splits=2
        )
    assert collect_sorted(outcomes_df, "row_num", "split_no", "ok") == [
        (1, 0, True),
        (2, 0, True),
        (3, 1, True),
    ]
    assert len(calls.take("body")) == 3
    upload_splits(
        df, f"{target}/bulk", calls.around(senders.stand_in_csv_import), splits=2
    )
    assert calls.take("body") == [
        "external_id,row_num\na,1\na,2\n",
        "external_id,row_num\nb,3\n",
    ]


def test_splits_upload_in_order_and_restart_skips_accepted_splits(
    spark, loaded, target, calls
):
    data_dir = loaded.add("user_attributes", [make_user(n) for n in range(9)])

    def upload(fail_when=None, response=None):
        sender = calls.around(senders.stand_in_csv_import, fail_when, response)
        return collect_sorted(
            profile_bulk_delivery(spark, data_dir, target, splits=4, sender=sender),
            "split_no",
            "api_status",
        )

    with pytest.raises(SenderError, match="no route"):
        upload(lambda request: request["split_no"] == 1)
    assert calls.take("split_no") == [0, 1]
    assert upload(lambda request: request["split_no"] == 2, ERROR_RESPONSE) == [
        (0, 202),
        (1, 202),
        (2, 503),
        (3, 202),
    ]
    assert calls.take("split_no") == [1, 2, 3]
    assert upload() == [(n, 202) for n in range(4)]
    assert calls.take("split_no") == [2]

    loaded.add("user_attributes", [make_user(9)])
    upload()
    assert calls.take("split_no", "record_count") == [(1, 3), (2, 2), (3, 2)]


def test_large_table_produces_one_upload_per_split(spark, target, calls):
    df = spark.range(120_003).selectExpr("id", "string(id) AS user_id")
    outcomes_df = upload_splits(
        df, target, calls.around(senders.stand_in_csv_import), 10, "id"
    )
    uploads = calls.take("split_no", "body")
    assert [split_no for split_no, _ in uploads] == list(range(10))
    assert [row for _, body in uploads for row in body.split()[1:]] == [
        f"{n},{n},{n + 1}" for n in range(120_003)
    ]
    assert (
        collect_sorted(outcomes_df, "record_count", "ok")
        == [(12_000, True)] * 7 + [(12_001, True)] * 3
    )
    assert os.listdir(target) == ["outcomes"]


def test_partial_upload_is_marked_failed_and_retried(spark, loaded, target, calls):
    data_dir = loaded.add("user_attributes", [make_user(1), make_user(2), make_user(3)])
    partial_df = profile_bulk_delivery(
        spark,
        data_dir,
        target,
        splits=2,
        sender=lambda _: '{"status": 202, "records": 1}',
    )
    assert collect_sorted(
        partial_df, "split_no", "records_received", "api_status", "ok"
    ) == [(0, 1, 202, False), (1, 1, 202, True)]
    retry_df = profile_bulk_delivery(
        spark,
        data_dir,
        target,
        splits=2,
        sender=calls.around(senders.stand_in_csv_import),
    )
    assert calls.take("split_no") == [0]
    assert collect_sorted(retry_df, "split_no", "records_received", "ok") == [
        (0, 2, True),
        (1, 1, True),
    ]


@pytest.mark.parametrize("wave_size", [10_000, 9])
def test_rows_are_sent_in_order_within_each_split(
    spark, loaded, target, calls, wave_size
):
    data_dir = loaded.add(
        "user_attributes", [make_user(n * 7919 % 50 * 40_000) for n in range(50)]
    )
    with spark_settings(spark, {"spark.sparkbi.requestsPerWave": wave_size}):
        attribute_row_delivery(
            spark,
            data_dir,
            target,
            splits=2,
            sender=calls.around(senders.stand_in_track),
        )
    requests_by_split = sorted(
        calls.take("split_no", "row_num"), key=lambda request: request[0]
    )
    assert requests_by_split == [(n // 25, n + 1) for n in range(50)]


def test_restart_after_mid_split_failure_repeats_at_most_the_in_flight_batch(
    spark, loaded, target, calls
):
    def send_or_crash(request):
        if request["row_num"] == 13:
            raise SystemExit("executor lost")
        return senders.stand_in_track(request)

    data_dir = loaded.add("user_attributes", [make_user(n) for n in range(40)])
    with spark_settings(spark, {"spark.sparkbi.requestsPerWave": 5}):
        with pytest.raises(Exception, match="executor lost"):
            attribute_row_delivery(
                spark, data_dir, target, splits=2, sender=send_or_crash
            )
        result_df = attribute_row_delivery(
            spark,
            data_dir,
            target,
            splits=2,
            sender=calls.around(senders.stand_in_track),
        )
    assert (
        {*range(11, 21), *range(36, 41)}
        <= set(calls.take("row_num"))
        <= {*range(11, 21), *range(31, 41)}
    )
    assert collect_sorted(result_df, "row_num", "ok") == [
        (n, True) for n in range(1, 41)
    ]


@pytest.mark.parametrize("job", [delivery_resume, delivery_retry_rounds])
def test_interrupted_recovery_does_not_resend_completed_batches(
    spark, tables, target, calls, job
):
    tables.add("delivery_log", [])
    data_dir = tables.add("user_attributes", [make_user(n) for n in range(60)])
    sender = calls.around(senders.stand_in_track)
    with spark_settings(
        spark, {"spark.sparkbi.requestsPerWave": 10, "spark.sql.shuffle.partitions": 2}
    ):
        with stop_at_call(Delivery, "send", 2):
            job(spark, data_dir, target, sender=sender)
        first_run_ids = calls.take("record_id")
        job(spark, data_dir, target, sender=sender)
    assert 10 <= len(first_run_ids) <= 30
    assert sorted(first_run_ids + calls.take("record_id")) == list(range(60))


def test_no_batch_starts_after_fatal_sender_error(spark, tables, target, calls):
    data_dir = tables.add("user_attributes", [make_user(n) for n in range(40)])
    sender = calls.around(
        senders.stand_in_profile, lambda request: request["row_num"] == 1
    )
    with spark_settings(spark, {"spark.sparkbi.requestsPerWave": 3}), pytest.raises(
        SenderError
    ):
        profile_patch_delivery(spark, data_dir, target, 2, sender)
    assert sorted(calls.take("row_num")) == [1, 21, 22, 23]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (attribute_row_delivery, [(7, "x"), (9, "z")]),
        (profile_patch_delivery, [(7, 1), (9, 2)]),
        (profile_bulk_delivery, [(0, 7), (1, 9)]),
    ],
)
def test_delivery_supports_custom_warehouse_table_and_key(
    spark, tables, target, job, expected
):
    rows = [(9, "marts", "z"), (8, "other", "y"), (7, "marts", "x")]
    tables.add(
        "warehouse_rows",
        [
            (row_id, "core-prod", dataset, "stores", key, key)
            for row_id, dataset, key in rows
        ],
    )
    data_dir = tables.add("status_polls", [make_poll(1, "stores", dataset="marts")])
    result_df = job(
        spark, data_dir, target, splits=2, table="core-prod.marts.stores", key="row_id"
    )
    assert [row[:2] for row in collect_sorted(result_df)] == expected


def test_patch_delivery_skips_missing_user_ids_and_raises_on_sender_error(
    spark, tables, target, calls
):
    data_dir = tables.add(
        "user_attributes",
        [make_user(1, "a"), make_user(2, None), make_user(3, "b", email=None)],
    )
    profile_patch_delivery(
        spark, data_dir, target, sender=calls.around(senders.stand_in_profile)
    )
    assert sorted(calls.take("path")) == ["/a/profile", "/b/profile"]
    assert read_stored_rows(target, "_reports/unsent_rows", "record_id") == [(2,)]
    with pytest.raises(SenderError):
        profile_patch_delivery(
            spark, data_dir, target, sender=calls.around(senders.stand_in_profile, bool)
        )


def test_ndjson_delivery_limits_batch_size_and_stores_responses(
    spark, tables, target, calls
):
    data_dir = tables.add(
        "user_attributes",
        [make_user(n, "u" if n else "", store_name="a\nb") for n in range(6)],
    )
    profile_ndjson_delivery(
        spark, data_dir, target, 2, calls.around(senders.stand_in_ndjson_import)
    )
    batch_row_nums = [
        [json.loads(line)["row_num"] for line in body.split("\n")]
        for body in calls.take("body")
    ]
    assert sorted(batch_row_nums) == [[1, 2], [3, 4], [5]]
    assert collect_sorted(
        spark.read.parquet(f"{target}/outcomes/*"), "batch_no", "api_status"
    ) == [(n, 202) for n in range(3)]
    assert read_stored_rows(target, "_reports/unsent_rows", "record_id") == [(0,)]


def test_resend_sends_rows_in_order_for_each_selected_user(
    spark, tables, target, calls
):
    data_dir = tables.add(
        "user_attributes", [make_user(n, "abc"[n % 3]) for n in reversed(range(60))]
    )
    sender = calls.around(
        senders.stand_in_track,
        lambda request: request["record_id"] == 3,
        '{"message": "Success"}',
    )
    with spark_settings(spark, {"spark.sparkbi.requestsPerWave": 15}):
        selected_user_resend(spark, data_dir, target, ["a", "b"], sender)
    sent_rows = calls.take("external_id", "record_id")
    assert {
        key: [n for sent_key, n in sent_rows if sent_key == key] for key in "abc"
    } == {
        "a": list(range(0, 60, 3)),
        "b": list(range(1, 60, 3)),
        "c": [],
    }
    assert collect_sorted(
        spark.read.parquet(f"{target}/outcomes/*").where("NOT ok"), "record_id"
    ) == [(3,)]


def test_resume_sends_and_returns_only_pending_rows(spark, tables, target, calls):
    tables.add(
        "delivery_log", [make_call(1, "done"), make_call(2, "failed", ERROR_RESPONSE)]
    )
    data_dir = tables.add(
        "user_attributes",
        [
            make_user(1, "done"),
            make_user(2, "failed"),
            make_user(3, "new"),
            make_user(4, "new"),
        ],
    )
    initial_pending = [(2, "failed", 1), (3, "never_sent", 0), (4, "never_sent", 0)]
    for rejected_id, expected in [
        (4, initial_pending),
        (None, [(4, "failed", 1)]),
        (None, []),
    ]:
        sender = calls.around(
            senders.stand_in_track,
            lambda request, n=rejected_id: request["record_id"] == n,
            ERROR_RESPONSE,
        )
        result_df = delivery_resume(spark, data_dir, target, sender)
        assert (
            collect_sorted(result_df, "record_id", "reason", "call_count") == expected
        )
        assert sorted(calls.take("record_id")) == [row[0] for row in expected]


def test_retries_resend_only_failed_rows_and_resume_after_interruption(
    spark, tables, target, calls
):
    failure_counts = {"at once": 0, "second": 1, "last": 3, "never": 4}
    keys = [key for key, count in failure_counts.items() for _ in range(count)]
    tables.add("delivery_log", [make_call(n, key, None) for n, key in enumerate(keys)])
    data_dir = tables.add(
        "user_attributes", [make_user(n, key) for n, key in enumerate(failure_counts)]
    )
    sender = calls.around(senders.stand_in_flaky_track)
    with stop_at_call(Delivery, "send", 3):
        delivery_retry_rounds(spark, data_dir, target, sender=sender)
    assert sorted(calls.take("attempt", "record_id")) == [
        (1, 0),
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 1),
        (2, 2),
        (2, 3),
    ]
    assert_matches_sql(
        delivery_retry_rounds(spark, data_dir, target, sender=sender),
        delivery_retry_rounds,
        data_dir,
    )
    assert sorted(calls.take("attempt", "record_id")) == [
        (3, 2),
        (3, 3),
        (4, 2),
        (4, 3),
    ]
    assert read_stored_rows(target, "undelivered", "external_id") == [("never",)]


def count_commits(target):
    return len(list(Path(target, "profiles/commits").glob("*.json")))


def test_profile_upsert_resumes_after_interruption_and_merges_late_arriving_rows(
    spark, tables, target
):
    data_dir = tables.add(
        "user_attributes",
        [
            make_user(1, day=1),
            make_user(2, day=2, country="A"),
            make_user(3, day=3),
            make_user(4, ""),
        ],
    )
    with stop_at_call(Location, "write_text", 3):
        profile_store_upsert(spark, data_dir, target)
    for _ in range(2):
        assert_matches_sql(
            profile_store_upsert(spark, data_dir, target),
            profile_store_upsert,
            data_dir,
        )
        assert count_commits(target) == 3
    tables.add(
        "user_attributes",
        [make_user(5, day=0, country="old"), make_user(6, day=2, country="late")],
    )
    assert_matches_sql(
        profile_store_upsert(spark, data_dir, target), profile_store_upsert, data_dir
    )
    assert read_stored_rows(target, "_reports/rows_without_key", "record_id") == [(4,)]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_profile_upsert_is_independent_of_arrival_order(spark, tables, target, order):
    batches = [
        [make_user(5, "b"), make_user(6, "a", country="early")],
        [make_user(2, "a", -1)],
        [make_user(10, "a", country="last")],
    ]
    for batch_index in order:
        profiles_df = profile_store_upsert(
            spark, tables.add("user_attributes", batches[batch_index]), target
        )
    assert collect_sorted(
        profiles_df,
        "external_id",
        "record_id",
        "country",
        "first_partition",
        "upsert_count",
    ) == [
        ("a", 10, "last", date(2022, 9, 11), 3),
        ("b", 5, None, date(2022, 9, 12), 1),
    ]


def test_long_backfill_is_compacted_once(spark, tables, target):
    data_dir = tables.add(
        "user_attributes", [make_user(n, str(n % 3), -n) for n in range(40)]
    )
    assert_matches_sql(
        profile_store_upsert(spark, data_dir, target), profile_store_upsert, data_dir
    )
    assert (count_commits(target), len(os.listdir(f"{target}/profiles/parts"))) == (
        40,
        2,
    )


def test_changes_are_partitioned_by_day_and_include_current_values(
    spark, tables, target
):
    rows = [
        make_user(1, "stays"),
        make_user(2, "goes"),
        make_user(3, "stays", 1, country="A"),
    ]
    attribute_change_delivery(spark, tables.add("user_attributes", rows), target)
    part_files = Path(target, "changes/table_partition=2022-09-13").glob("part-*")
    records = {
        r["external_id"]: r
        for part_file in part_files
        for r in map(json.loads, part_file.read_text().splitlines())
    }
    assert {
        key: (r["change_kind"], r["changed_columns"], r["country"])
        for key, r in records.items()
    } == {
        "stays": ("changed", ["country"], "A"),
        "goes": ("removed", [], None),
    }


@pytest.fixture
def connect(monkeypatch):
    """Mock HTTPSConnection with a single connection that returns an error response for every request."""
    connection_cls = mock.Mock()
    connection_cls.return_value.getresponse.return_value.read.return_value = (
        ERROR_RESPONSE.encode()
    )
    monkeypatch.setattr(senders, "HTTPSConnection", connection_cls)
    return connection_cls


def test_http_sender_reuses_connection_and_reads_token_from_environment(
    monkeypatch, connect
):
    # Dummy token used only for this test.
    monkeypatch.setenv("PROFILE_AUTHORIZATION", "Bearer made-up")
    sender = senders.HttpSender(
        "https://example.com/{user_id}/profile",
        "PATCH",
        authorization_variable="PROFILE_AUTHORIZATION",
    )
    assert [sender({"user_id": "../a b", "body": "é"}) for _ in range(2)] == [
        ERROR_RESPONSE
    ] * 2
    connect.assert_called_once_with("example.com", timeout=60)
    method, path, body_chunks, headers = connect.return_value.request.call_args.args
    assert (method, path, b"".join(body_chunks)) == (
        "PATCH",
        "/..%2Fa%20b/profile",
        "é".encode(),
    )
    assert (headers["Authorization"], headers["Content-Length"]) == (
        "Bearer made-up",
        "2",
    )


def test_http_upload_uses_multipart_form_and_retries_on_connection_reset(connect):
    uploads = []

    def handle_request(method, path, body_chunks, headers):
        content = b"".join(body_chunks)
        assert len(content) == int(headers["Content-Length"])
        form = email.message_from_bytes(
            f"Content-Type: {headers['Content-Type']}\n\n".encode() + content
        )
        [upload] = form.get_payload()
        uploads.append(
            (
                upload.get_param("name", header="content-disposition"),
                upload.get_payload(),
            )
        )
        if len(uploads) == 1:
            raise ConnectionResetError

    connect.return_value.request.side_effect = handle_request
    sender = senders.HttpSender(
        "https://example.com", content_type="text/csv", upload_field="file"
    )
    assert sender({"body": io.BytesIO(b"a,b\n")}) == ERROR_RESPONSE
    assert uploads == [("file", "a,b\n")] * 2
