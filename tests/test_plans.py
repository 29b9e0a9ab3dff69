import json
from pathlib import Path

import pytest
import yaml

from sparkbi.delivery.senders import stand_in_csv_import, stand_in_track
from sparkbi.plans.configs import job_config_load
from sparkbi.plans.refresh import refresh_config_documents, sheet_records
from sparkbi.plans.runner import run_configured_jobs
from sparkbi.readiness.polls import TableName, TableNotReady, require_loaded
from sparkbi.sources.tables import read_table
from tests.rows import (
    NOON,
    SHEET_HEADER,
    config,
    line,
    measures,
    make_poll,
    make_sheet_rows,
    make_tile,
    make_user,
    views,
)
from tests.support import (
    list_output_files,
    collect_sorted,
    read_stored_rows,
    write_folder,
)


def write_config_folder(path, *configs):
    return write_folder(
        path / "configs", {file_path: body for file_path, _, body in configs}
    )


def test_loads_valid_configs_into_typed_table_and_quarantines_invalid_configs(
    spark, tmp_path, target
):
    config_dir = write_config_folder(
        tmp_path,
        config("row_upsert", "good", splits=4),
        config("row_upsert", "quoted", splits="4"),
        config("workbook", "lacking", emails=...),
        ("workbook/empty.json", "workbook", ""),
    )
    job_config_load(spark, "unused", target, config_dir)
    assert read_stored_rows(target, "jobs", "dag_id", "table_name", "splits") == [
        ("good", "user_attributes", 4)
    ]
    assert read_stored_rows(
        target, "_reports/rejected_configs", "file_path", "status", "missing_keys"
    ) == [
        ("row_upsert/quoted.json", "bad_splits", []),
        ("workbook/empty.json", "malformed", []),
        ("workbook/lacking.json", "incomplete", ["emails"]),
    ]


def test_readiness_check_raises_with_failure_reason(spark, tables):
    polls_df = read_table(
        spark,
        tables.add(
            "status_polls", [make_poll(1, "a"), make_poll(2, "b", '{"error": "down"}')]
        ),
        "status_polls",
    )
    require_loaded(polls_df, TableName.parse("core-prod.outbound.a"))
    for table, reason in {
        "b": "ETL FAIL: down",
        "never": "ETL FAIL: Unknown status or error",
    }.items():
        with pytest.raises(TableNotReady, match=reason):
            require_loaded(polls_df, TableName("core-prod", "outbound", table))


def test_sheets_can_be_read_from_csv_files(spark, tmp_path):
    sheets_dir = write_folder(
        tmp_path, {"needs.csv": 'Table Name,Name\r\nfees,"Sales, daily"\r\nshort\r\n'}
    )
    records_df = sheet_records(spark, "unused", sheets_dir)
    assert collect_sorted(records_df, "row_no", "target_name", "table_name") == [
        (1, "Sales, daily", "fees"),
        (2, None, "short"),
    ]
    with pytest.raises(Exception, match="Line 1 of cut.csv is no CSV record"):
        sheet_records(
            spark, "unused", write_folder(tmp_path, {"cut.csv": 'Name\n"open'})
        ).collect()


def test_refresh_writes_yaml_and_skips_folder_name_collisions(spark, tables, target):
    name = '[Q3]: "A/B" #1\x85\u2028\\'
    rows = make_sheet_rows(
        SHEET_HEADER,
        [name, "workbook", "yes", "origins-prod", "billing", "fees", "0 6 * * *"],
        [name, "other", "other", "unknown", "x", "y"],
        ["Twin"],
        ["twin"],
    )
    refresh_config_documents(
        spark,
        tables.add("sheet_rows", rows),
        target,
        "2023-01-01",
        {"owner": "data desk"},
    )
    [path] = list_output_files(target)
    folder = 'tableau_[q3]:_"a_and_b"_#1\x85\N{LINE SEPARATOR}\\'
    assert Path(path).parts[1:] == (folder, "config.yml")
    step = {
        "type": "refresh_tableau",
        "name": f"refresh_{folder}_extract",
        "checkStatus": True,
    }
    assert yaml.safe_load(Path(target, path).read_text()) == {
        "name": f"TABLEAU_{folder}-refresh_extract",
        "dagConfig": {"schedule_interval": '"0 6 * * *"'},
        "defaultArgs": {
            "start_date": "datetime(2022, 12, 31)",
            "retry_delay": "timedelta(seconds=600)",
            "retries": 18,
            "owner": "data desk",
        },
        "preconditions": [
            {
                "type": "dq-api-ws",
                "name": "fees_loaded",
                "table_uri": "{{params.datasets.billing_do}}.fees",
            },
            {"type": "dq-api-ws", "name": "y_loaded", "table_uri": None},
        ],
        "stages": [
            {
                "name": "refresh_extract",
                "steps": [
                    {
                        **step,
                        "target": {"type": "workbook", "name": name, "project": "yes"},
                    }
                ],
            }
        ],
    }
    assert read_stored_rows(target, "_reports/shared_folders", "target_name") == [
        ("Twin",),
        ("twin",),
    ]


def test_rerun_retries_only_unsuccessful_jobs(spark, tables, tmp_path, target, calls):
    tables.add(
        "report_catalog",
        [(50, "dashboard", "Sales"), (10, "workbook", "Book"), (1, "view", "Wide", 10)],
    )
    tables.add("dashboard_tiles", [make_tile(1, "Fees", partner_key="")])
    tables.add(
        "settlement_lines", [line(1, "p", country="A"), line(2, "q", country="B")]
    )
    tables.add("view_measures", measures((1, "north", "Orders", "3")))
    tables.add("user_attributes", [make_user(n) for n in range(4)])
    tables.add(
        "warehouse_rows", [(1, "core-prod", "late", "user_attributes", "its own")]
    )
    tables.add(
        "bucket_objects",
        [("mail/text/Sales.pdf", "b", 9, NOON), ("mail/text/Old.csv", "b", 9, NOON)],
    )
    data_dir = tables.add(
        "status_polls", [make_poll(1, "user_attributes"), make_poll(2, "dropped")]
    )
    config_dir = write_config_folder(
        tmp_path,
        config(
            "dashboard",
            "text",
            csvFilter="{'partner_key': 'p'}",
            filesFormat="PDF_and_CSV",
        ),
        config("dashboard", "gone", lookerName="Gone"),
        config(
            "workbook",
            "half",
            viewNames=views("Wide", "Gone", view_format="PDF_and_CSV"),
        ),
        config("row_upsert", "rows"),
        config("row_upsert", "late", dataset="late"),
        config("row_upsert", "dropped", table="dropped"),
        config("bulk_upload", "bulk"),
        config("bulk_upload", "zero", splits=0),
    )

    def run_jobs(upload_fails):
        senders = {
            "row_upsert": calls.around(stand_in_track),
            "bulk_upload": calls.around(
                stand_in_csv_import,
                lambda request: upload_fails and request["split_no"] == 1,
            ),
        }
        outcomes_df = run_configured_jobs(
            spark,
            data_dir,
            target,
            config_dir,
            lambda job: senders[job.job_kind],
            "2022-09-12",
        )
        return {
            dag_id: tuple(state) for _, _, dag_id, *state in collect_sorted(outcomes_df)
        }

    first_outcomes = run_jobs(upload_fails=True)
    assert first_outcomes == {
        "text": ("succeeded", None, 1, 0, 2),
        "gone": ("failed", "dashboard_not_found", 0, 0, 0),
        "half": ("partial", "not_found", 1, 1, 1),
        "rows": ("succeeded", None, 4, 0, 0),
        "late": ("waiting", "ETL FAIL: Unknown status or error", 0, 0, 0),
        "dropped": ("failed", "table_not_found", 0, 0, 0),
        "bulk": ("failed", "ConnectionError: no route", 0, 0, 0),
        "zero": ("rejected", "bad_splits", 0, 0, 0),
    }
    assert len(calls.take("body")) == 4 + 2
    export_path = Path(target, "storage/b/mail/text/Fees - p.csv")
    assert export_path.read_text() == "country,line_count,amount\nA,1,\n"
    original_mtime = export_path.stat().st_mtime_ns

    tables.add("status_polls", [make_poll(3, "user_attributes", dataset="late")])
    assert run_jobs(upload_fails=False) == {
        **first_outcomes,
        "late": ("succeeded", None, 1, 0, 0),
        "bulk": ("succeeded", None, 2, 0, 0),
    }
    assert len(calls.take("body")) == 1 + 1
    assert export_path.stat().st_mtime_ns == original_mtime
    run_dir = f"{target}/2022-09-12"
    assert read_stored_rows(run_dir, "render_requests", "file_path", "file_name") == [
        ("dashboard/text.json", "Sales.pdf")
    ]
    assert read_stored_rows(run_dir, "view_render_requests", "view_name", "path") == [
        ("Gone", None),
        ("Wide", "mail/half/Wide.pdf"),
    ]


def test_delivers_rows_from_each_dataset_once_per_run_date(
    spark, tables, target, calls
):
    tables.add("warehouse_rows", [(1, "core-prod", "small", "stores", "small store")])
    spark.sql("SELECT 'large store' AS external_id").write.parquet(
        f"{tables.path}/core-prod/large/stores.parquet"
    )
    tables.add(
        "status_polls",
        [
            make_poll(n, "stores", dataset=name)
            for n, name in enumerate(["small", "large"])
        ],
    )
    jobs = [
        config("row_upsert", name, dataset=name, table="stores")
        for name in ("small", "large")
    ]
    data_dir = tables.add("config_files", jobs)
    sender = calls.around(stand_in_track)
    for day, expected_ids in [
        (12, ["large store", "small store"]),
        (12, []),
        (13, ["large store", "small store"]),
    ]:
        run_configured_jobs(
            spark,
            data_dir,
            target,
            sender_for=lambda _: sender,
            run_date=f"2022-09-{day}",
        )
        assert (
            sorted(
                json.loads(body)["attributes"][0]["external_id"]
                for body in calls.take("body")
            )
            == expected_ids
        )


def test_attaches_only_current_run_date_files_with_exact_names(
    spark, tables, tmp_path, target
):
    tables.add("report_catalog", [(50, "dashboard", "Sales")])
    data_dir = tables.add("dashboard_tiles", [make_tile(1, "Q3: fees")])
    for run_date, country in [("2022-09-12", "A"), ("2022-09-13", "B")]:
        config_dir = write_config_folder(
            tmp_path,
            config("dashboard", "a", bucketFolder="_mail/x", csvFilter={"c": country}),
        )
        run_configured_jobs(
            spark,
            data_dir,
            target,
            config_dir,
            run_date=run_date,
            storage_dir=str(tmp_path / "buckets"),
        )
        name = f"_mail/x/Q3: fees - {country}.csv"
        assert read_stored_rows(
            f"{target}/{run_date}", "attachments", "object_name", "stored_as"
        ) == [(name, f"b/{name}")]
        assert (
            tmp_path / "buckets/b" / name
        ).read_text() == "country,line_count,amount\n"


def test_errors_are_recorded_and_isolated_per_job_kind(
    spark, tables, target, monkeypatch
):
    def raise_permission_error(*_):
        raise PermissionError("the bucket is read-only")

    monkeypatch.setattr("sparkbi.plans.runner.export_workbooks", raise_permission_error)
    tables.add("status_polls", [make_poll(1, "user_attributes")])
    jobs = [
        config("workbook", "views"),
        config("row_upsert", "rows"),
        config("bulk_upload", "miscounted"),
    ]
    data_dir = tables.add("config_files", jobs)
    wrong_count_response = '{"status": 202, "records": 7}'
    run_configured_jobs(
        spark,
        data_dir,
        target,
        None,
        lambda job: lambda request: wrong_count_response,
        "2022-09-12",
    )
    assert read_stored_rows(
        target, "2022-09-12/_reports/job_outcomes", "dag_id", "outcome", "detail"
    ) == [
        ("miscounted", "failed", "refused"),
        ("rows", "succeeded", None),
        ("views", "failed", "the bucket is read-only"),
    ]
