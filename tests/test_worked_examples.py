"""Test jobs on small inputs against hand-computed expected results. All malformed inputs are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from sparkbi.registry import get_all_jobs
from tests.rows import (
    DAY,
    FINALIZED,
    NOON,
    ERROR_RESPONSE,
    SHEET_URL,
    SHEET_HEADER,
    make_call,
    config,
    line,
    measures,
    make_poll,
    make_sheet_rows,
    make_file_lines,
    make_tile,
    make_user,
    views,
)
from tests.support import collect_sorted

HOUR = timedelta(hours=1)
RUNNING_RESPONSE = '{"status": "RUNNING"}'
RERUN_PREFIX = "20220901_040000-"


@pytest.fixture
def run(spark, tables):
    """Provide a helper that adds rows to the named tables, runs a job and returns its sorted rows."""

    def run_job(name, **rows_by_table):
        for table, rows in rows_by_table.items():
            tables.add(table, rows)
        return collect_sorted(get_all_jobs()[name](spark, str(tables.path)))

    return run_job


def needs(*rows):
    """Build dependency sheet rows from ``(name, table)`` pairs."""
    return make_sheet_rows(
        SHEET_HEADER,
        *([name, "", "", "core-prod", "outbound", table] for name, table in rows),
    )


def test_status_poll_classify(run):
    cases = {
        '{"status": "Finalized", "error": "soft"}': ("Finalized", "soft", "ready"),
        '{"status": " FINALIZED"}': (" FINALIZED", None, "not_ready"),
        '{"status": "", "error": "down"}': ("", "down", "not_ready"),
        '{"status": 200, "error": "down"}': (None, "down", "error"),
        '{"job": {"status": "FINALIZED"}, "error": 5}': (None, None, "unknown"),
        '{"status":"FINALIZED"},"error":"cut"': (None, None, "unknown"),
        '{"status":"RUNNING"},"document":{"status":"FINALIZED"}': (
            None,
            None,
            "unknown",
        ),
        None: (None, None, "unknown"),
    }
    polls = [make_poll(n, "t", body) for n, body in enumerate(cases)]
    assert run("status_poll_classify", status_polls=polls) == [
        (n, *row) for n, row in enumerate(cases.values())
    ]


def test_delivery_answer_classify(run):
    cases = {
        ("track", '{"message": "success", "title": "ignored"}'): (
            None,
            "success",
            True,
        ),
        ("track", '{"message": "Success", "status": 200}'): (200, "Success", False),
        ("track", '{"message":"success"},"errors":[1]'): (None, None, False),
        ("profile", '{"status": 200, "message": 1, "title": "OK"}'): (200, "OK", True),
        ("profile", '{"status": "200"}'): (None, None, False),
        ("import", '{"status": 200}'): (200, None, False),
        ("import", '{"status": 202}'): (202, None, True),
        ("import", None): (None, None, False),
    }
    log = [
        make_call(n, body=body, service=service)
        for n, (service, body) in enumerate(cases)
    ]
    assert run("delivery_answer_classify", delivery_log=log * 2) == [
        (n, service, "u", *row) for n, ((service, _), row) in enumerate(cases.items())
    ]


def test_delivery_readiness_gate(run):
    polls = [
        make_poll(1, "a", RUNNING_RESPONSE),
        make_poll(2, "a"),
        make_poll(3, "b", RUNNING_RESPONSE, NOON + HOUR),
        make_poll(4, "b"),
    ]
    polls += [
        make_poll(5, "c", '{"error": "down"}'),
        make_poll(6, "d", dataset="other"),
    ]
    configs = [
        *(config("row_upsert", name, table=name) for name in "abcd"),
        config("bulk_upload", "e", table=...),
    ]
    assert run("delivery_readiness_gate", status_polls=polls, config_files=configs) == [
        (
            "row_upsert/a.json",
            "core-prod.outbound.a",
            NOON,
            True,
            "ETL OK: status FINALIZED",
        ),
        (
            "row_upsert/b.json",
            "core-prod.outbound.b",
            NOON + HOUR,
            False,
            "ETL FAIL: RUNNING",
        ),
        ("row_upsert/c.json", "core-prod.outbound.c", NOON, False, "ETL FAIL: down"),
        (
            "row_upsert/d.json",
            "core-prod.outbound.d",
            None,
            False,
            "ETL FAIL: Unknown status or error",
        ),
    ]


def test_refresh_readiness_gate_and_blocked_table_impact(run):
    polls = [
        make_poll(1, "loaded"),
        make_poll(2, "reloading"),
        make_poll(3, "reloading", RUNNING_RESPONSE, NOON + HOUR),
    ]
    rows = needs(
        ("A", "loaded"),
        ("B", "reloading"),
        ("B", "reloading"),
        ("C", "reloading"),
        ("C", "new"),
        ("", "x"),
    )
    assert run("refresh_readiness_gate", status_polls=polls, sheet_rows=rows) == [
        (SHEET_URL, "A", 1, [], True),
        (SHEET_URL, "B", 1, ["core-prod.outbound.reloading"], False),
        (
            SHEET_URL,
            "C",
            2,
            ["core-prod.outbound.new", "core-prod.outbound.reloading"],
            False,
        ),
    ]
    assert run("blocked_table_impact") == [
        ("core-prod", "outbound", "new", 1, 0, None),
        ("core-prod", "outbound", "reloading", 2, 1, NOON),
    ]


def test_table_wait_outcomes(run):
    deadline = NOON + 3 * HOUR
    after_deadline = NOON + 3 * HOUR + timedelta(microseconds=1)
    responses = [
        ("a", RUNNING_RESPONSE, NOON),
        ("a", RUNNING_RESPONSE, deadline),
        ("a", FINALIZED, deadline),
    ]
    responses += [
        ("b", None, NOON),
        ("b", FINALIZED, after_deadline),
        ("b", RUNNING_RESPONSE, NOON + 24 * HOUR),
    ]
    outcomes = run(
        "table_wait_outcomes",
        status_polls=[make_poll(n, *response) for n, response in enumerate(responses)],
    )
    assert [row[2:] for row in outcomes] == [
        ("a", DAY, NOON, deadline, 1, "in_time"),
        ("b", DAY, NOON, after_deadline, 1, "late"),
        ("b", date(2022, 9, 13), NOON + 24 * HOUR, None, 1, "never"),
    ]


def test_csv_diff_summary_and_approx_csv_overlap(run):
    files = {
        "a": "hxy",
        f"{RERUN_PREFIX}a": "yhx",
        "b": "hxx",
        f"{RERUN_PREFIX}b": "hx",
        "c": "hxx",
        f"{RERUN_PREFIX}c": "hXy",
        "d": "h",
    }
    lines = [
        row
        for name, contents in files.items()
        for row in make_file_lines(name, "compare", *contents)
    ]
    assert run(
        "csv_diff_summary",
        file_lines=lines + make_file_lines(f"{RERUN_PREFIX}d", "views", "h"),
    ) == [
        ("a", f"{RERUN_PREFIX}a", 3, 3, 0, 0, "same"),
        ("b", f"{RERUN_PREFIX}b", 3, 2, 0, 0, "repeats_differ"),
        ("c", f"{RERUN_PREFIX}c", 3, 3, 2, 2, "different"),
        ("d", None, 1, None, None, None, "unpaired"),
    ]
    assert run("approx_csv_overlap") == [
        ("a", f"{RERUN_PREFIX}a", 1),
        ("b", f"{RERUN_PREFIX}b", 1),
        ("c", f"{RERUN_PREFIX}c", 0.25),
    ]


def test_csv_field_diff(run):
    original = make_file_lines(
        "a",
        "compare",
        "0,h,,,,",
        "1,cut",
        "1,7,,2.0,XVA,late",
        "1,8,,9,,",
        "2,7,,,,",
        ",1,,,,",
    )
    rerun = make_file_lines(
        f"{RERUN_PREFIX}a",
        "compare",
        "0,H,,,,",
        '"2","7","",,,',
        "1,7,,2.00,XVA,",
        "3,,,,,",
        ",2,,,,",
    )
    assert run("csv_field_diff", file_lines=original + rerun) == [
        ("a", f"{RERUN_PREFIX}a", "1", "amount", "2.0", "2.00"),
        ("a", f"{RERUN_PREFIX}a", "1", "reason", "late", ""),
    ]


def test_csv_schema_inference(run):
    lines = make_file_lines(
        "v",
        "views",
        "a,b,c,d,e",
        ',TRUE,-007,1,"1,000"',
        ',false,"",9223372036854775808,1',
        "x,x",
    )
    assert run("csv_schema_inference", file_lines=lines) == [
        ("v", 0, "a", "empty", 0, 2),
        ("v", 1, "b", "boolean", 2, 0),
        ("v", 2, "c", "bigint", 1, 1),
        ("v", 3, "d", "double", 2, 0),
        ("v", 4, "e", "string", 2, 0),
    ]


def test_filter_text_parse(run):
    configs = [
        config(
            "dashboard",
            "a",
            csvFilter={"z": "1, ,2", "none": "x", "n": 5, "b": ""},
            pdfFilter="{'z': \"it's\"}",
        ),
        config("dashboard", "b", csvFilter="{'cut': ", pdfFilter=None),
    ]
    assert run("filter_text_parse", config_files=configs) == [
        ("dashboard/a.json", "csvFilter", 0, "z", "1, ,2", ["1", "", "2"], True),
        ("dashboard/a.json", "csvFilter", 1, "b", "", [""], True),
        ("dashboard/a.json", "pdfFilter", 0, "z", "it's", ["it's"], True),
        ("dashboard/b.json", "csvFilter", 0, None, None, None, False),
    ]


def test_dashboard_title_lookup_and_pdf_render_requests(run):
    catalog = [
        (51, "dashboard", "SALES"),
        (50, "dashboard", "Sales"),
        (9, "workbook", "sales"),
    ]
    configs = [
        config(
            "dashboard",
            "a",
            lookerName="sales",
            filesFormat="PDF",
            pdfFilter={"Zone é": "n/s~", "A": "1*"},
        ),
        config("dashboard", "b", lookerName="Sale%", filesFormat="PDF"),
    ]
    assert run(
        "dashboard_title_lookup", report_catalog=catalog, config_files=configs
    ) == [
        ("dashboard/a.json", "sales", 50, "Sales", 2),
        ("dashboard/b.json", "Sale%", None, None, 0),
    ]
    assert run("pdf_render_requests") == [
        (
            "dashboard/a.json",
            50,
            "Zone+%C3%A9=n%2Fs~&A=1%2A",
            "Sales - n/s~ - 1*.pdf",
            1260,
            5499,
        )
    ]


def test_tile_filter_override_and_unfiltered_tile_audit(run):
    inputs = {
        "report_catalog": [(50, "dashboard", "Sales")],
        "dashboard_tiles": [
            make_tile(1, "Fees", material="M1", country="B"),
            make_tile(2, "All"),
            make_tile(3, None, country="B"),
        ],
        "config_files": [config("dashboard", "a", csvFilter={"country": "A"})],
    }
    assert run("tile_filter_override", **inputs) == [
        ("dashboard/a.json", 1, 0, "material", "M1", "M1", False),
        ("dashboard/a.json", 1, 1, "country", "B", "A", True),
    ]
    assert run("unfiltered_tile_audit") == [
        ("dashboard/a.json", 2, "country", "A", "All")
    ]


def test_export_bucket_reconcile(run):
    lines = [
        line(1, name="a"),
        line(1, name="a"),
        line(2, name="b"),
        line(3, week=None, name="c"),
    ]
    prefix = "exports/weekly/2022-09-11"
    sizes = {
        f"{prefix}/a": 5,
        f"{prefix}/b": 0,
        f"{prefix}/z": 0,
        f"{prefix}/": 0,
        "exports/other": 1,
    }
    objects = [(name, "partner-drop", size, NOON) for name, size in sizes.items()]
    objects.append(("exports/weekly/None/c", "other bucket", 1, NOON))
    assert run(
        "export_bucket_reconcile", settlement_lines=lines, bucket_objects=objects
    ) == [
        (f"{prefix}/a", 2, 5, "present"),
        (f"{prefix}/b", 1, 0, "empty"),
        (f"{prefix}/z", 0, 0, "orphan"),
        ("exports/weekly/None/c", 1, None, "missing"),
    ]


def test_fragment_name_conflicts(run):
    fragments = [
        ("p", "w", "a"),
        ("p", "w", "a"),
        ("p", "w", None),
        (None, "w", "a"),
        ("p", "v", "b"),
        ("q", "w", "c"),
    ]
    assert run(
        "fragment_name_conflicts",
        settlement_lines=[line(n, *row) for n, row in enumerate(fragments)],
    ) == [
        ("w", None, "a", 1, 2, 1),
        ("w", "p", None, 2, 1, 1),
        ("w", "p", "a", 2, 2, 2),
    ]


def test_week_label_audit(run):
    lines = [
        line(1),
        line(2, week=None),
        line(3, week=None),
        line(4, loaded_at=datetime(2022, 9, 11, 23)),
    ]
    assert run("week_label_audit", settlement_lines=lines) == [
        ("p", None, "2022-09-11", 2, 2),
        ("p", "2022-09-11", "2022-09-04", 1, 4),
    ]


def test_week_suffix_calendar(run):
    assert run(
        "week_suffix_calendar",
        settlement_lines=[line(1), line(2, loaded_at=NOON + HOUR)],
    ) == [
        (DAY, date(2022, 9, day), date(2022, 9, 4 if day <= 11 else 11))
        for day in range(5, 19)
    ]


def test_billing_first_values(run):
    rows = [
        (7, 1, "fees", "x"),
        (3, 1, None, "y"),
        (9, 1, "Fees", "y"),
        (4, None, None, None),
    ]
    lines = [
        line(n, billing_info_id=key, folder_name=folder, anonymized_file_name=name)
        for n, key, folder, name in rows
    ]
    assert run("billing_first_values", settlement_lines=lines) == [
        (None, None, None, 0, 0, 1),
        (1, None, "y", 2, 2, 3),
    ]


def test_line_break_cleanup_and_csv_roundtrip(run):
    cases = {
        'a,"b"\r\n\tc ': 'a,"b"c ',
        "\\\\tn\\T": "\\n\\T",
        "\\\nn": "\\n",
        "\\r": "",
        "": "",
        None: None,
    }
    lines = [
        line(n, description=text, amount=0.1 + 0.2) for n, text in enumerate(cases)
    ]
    cleaned = run("line_break_cleanup", settlement_lines=lines)
    assert cleaned == [(n, None, text) for n, text in enumerate(cases.values())]
    assert run("csv_roundtrip") == [
        (n, "p", "2022-09-11", "p.csv", *[None] * 7, 0.1 + 0.2, None, text, NOON)
        for n, text in enumerate(cases)
    ]


def test_drop_listed_columns(run):
    users = [
        make_user(
            1,
            store_name="Shop",
            country="A",
            order_count=2,
            opted_in=True,
            last_order_at=NOON,
        )
    ]
    assert run("drop_listed_columns", user_attributes=users) == [
        (1, "u", "u", DAY, "A", 2, True, NOON)
    ]


def test_extract_add_column_and_extract_weekly_measures(run):
    row = {
        "date_day": DAY,
        "site": "NA",
        "priority": "03",
        "page": "",
        "total_impressions": 1.5,
    }
    assert (
        run("extract_add_column", ads_extract=[row, row])
        == [(DAY, "NA", None, None, "03", "", None, None, None, "", 1.5, *[None] * 28)]
        * 2
    )
    weekly = run(
        "extract_weekly_measures",
        ads_extract=[{"date_day": date(2022, 9, 18), "site": "NA", "clicks": 4.0}],
    )
    assert {row[:3] for row in weekly} == {(date(2022, 9, 11), "NA", None)}
    assert [row[3:] for row in weekly] == [
        ("clicks", 4),
        ("impression_cost_usd", None),
        ("orders_att", None),
        ("orders_total_amount_usd_att", None),
        ("total_impressions", 3),
    ]


def test_mail_folder_audit(run):
    start = datetime(2022, 9, 18)
    timestamps = {
        "mail/a/x.csv": start,
        "mail/a/old/x.csv": start - HOUR,
        "mail/a/": NOON,
        "mail/ab/x.csv": NOON,
    }
    objects = [
        *((name, "b", 1, ts) for name, ts in timestamps.items()),
        ("mail/a/y.csv", "other", 1, NOON),
    ]
    configs = [
        config("workbook", "a"),
        config("dashboard", "a_"),
        config("dashboard", "none", bucketFolder=...),
    ]
    assert run("mail_folder_audit", bucket_objects=objects, config_files=configs) == [
        ("dashboard/a_.json", 0, 0, 0, 0),
        ("workbook/a.json", 3, 1, 1, 1),
    ]


def test_object_name_parts(run):
    cases = {
        ".csv": ("", ".csv", "", None),
        "a//c/d/e.csv.GZ": ("a//c/d", "e.csv.GZ", ".GZ", "e.csv.GZ"),
        "a/b.c/": ("a/b.c", "", "", None),
    }
    parts = run(
        "object_name_parts", bucket_objects=[(name, "b", 1, NOON) for name in cases]
    )
    assert parts == [("b", name, *row) for name, row in cases.items()]


def test_recipient_subscriptions(run):
    configs = [
        config("workbook", "w", emails=[" A@example.com", "a@example.com", " ", None]),
        config("dashboard", "d"),
    ]
    assert run("recipient_subscriptions", config_files=configs) == [
        ("a@example.com", ["dashboard/d.json", "workbook/w.json"], 3)
    ]


def test_delivery_run_summary(run):
    log = [
        make_call(1, "a", ERROR_RESPONSE),
        make_call(2, "a"),
        make_call(2, "a"),
        make_call(3, None, None),
        make_call(4, "b", '{"status": 200}'),
    ]
    log += [
        make_call(5 + n, None, '{"status": 202}', service="import", split_no=n % 2)
        for n in range(3)
    ]
    log.append(
        make_call(
            9,
            None,
            None,
            service="import",
            split_no=2,
            sent_at=datetime(2022, 9, 13, 1, 0, 59, 999_999),
        )
    )
    assert run("delivery_run_summary", delivery_log=log) == [
        ("import", DAY, 4, 2, 1, "2022-09-12 22:00:59"),
        ("track", DAY, 4, 1, 2, "2022-09-12 09:00:00"),
    ]


def test_delivery_split_plan_and_approx_delivery_latency(run):
    minute_ms = 60_000
    latencies = [
        (0, 40 * minute_ms),
        (0, None),
        (1, 40 * minute_ms),
        (1, 10 * minute_ms),
    ]
    log = [
        make_call(n, split_no=split_no, latency_ms=latency)
        for n, (split_no, latency) in enumerate(latencies)
    ] * 2
    assert run(
        "delivery_split_plan",
        delivery_log=[*log, make_call(9, day=1, latency_ms=60 * minute_ms)],
    ) == [
        ("track", DAY, 2, 130 * minute_ms, 80 * minute_ms, False, 3),
        ("track", date(2022, 9, 13), 1, 60 * minute_ms, 60 * minute_ms, True, 1),
    ]
    assert run("approx_delivery_latency")[0] == ("track", DAY, 3, *[40 * minute_ms] * 3)


def test_split_overlap_audit_and_approx_audience_counts(run):
    users = [
        make_user(1, "fine"),
        make_user(2, "twice"),
        make_user(3, "twice", 1),
        make_user(4, ""),
        make_user(5, "new", 1),
    ]
    deliveries = [
        ("fine", 0),
        ("fine", 0),
        ("twice", 0),
        ("twice", 1),
        ("stray", 0),
        ("stray", 1),
    ]
    log = [
        make_call(n, key, split_no=split_no)
        for n, (key, split_no) in enumerate(deliveries)
    ]
    assert run(
        "split_overlap_audit",
        user_attributes=users,
        delivery_log=[*log, make_call(9, "new", None, 1)],
    ) == [
        (DAY, "stray", "unexpected", 2),
        (DAY, "twice", "doubled", 2),
        (date(2022, 9, 13), "twice", "missed", 0),
    ]
    assert run("approx_audience_counts") == [
        (DAY, 3, 2, 2),
        (date(2022, 9, 13), 2, 2, 3),
    ]


def test_measure_column_order_conflicts_and_values(run):
    lines = measures(
        (1, None, "Sales", "$1,000"),
        (1, None, "Rate", " 4.2% "),
        (1, None, "Sales", None),
        (1, "n", "sales", "(12.50)"),
        (1, None, "Rate", " 4.2% "),
        (1, None, None, "$"),
    )
    assert run("measure_column_order", view_measures=lines[::-1]) == [
        (1, "Rate", 2, 1, 2),
        (1, "Sales", 1, 0, 2),
        (1, "sales", 3, 3, 1),
    ]
    assert run("measure_pivot_conflicts") == [
        (1, "Valdoria", DAY, None, "Rate", 2, 1, 1),
        (1, "Valdoria", DAY, None, "Sales", 2, 2, 0),
    ]
    assert [row[2:] for row in run("measure_value_parse")] == [
        (1000, "ok"),
        (4.2, "ok"),
        (None, "missing"),
        (None, "bad"),
        (4.2, "ok"),
        (None, "missing"),
    ]


def test_catalog_full_paths(run):
    parents = {1: None, 2: 1, 3: 2, 4: 99, 5: 4, 6: 7, 7: 6, 8: 7}
    assert run(
        "catalog_full_paths",
        report_catalog=[
            (n, "project", f"p{n}", parent_id) for n, parent_id in parents.items()
        ],
    ) == [
        (1, "project", "rooted", 1, 0, "p1"),
        (2, "project", "rooted", 1, 1, "p1/p2"),
        (3, "project", "rooted", 1, 2, "p1/p2/p3"),
        *((n, "project", "orphan", None, None, None) for n in (4, 5)),
        *((n, "project", "cycle", None, None, None) for n in (6, 7, 8)),
    ]


def test_catalog_paged_lookup(run):
    catalog = [
        *((2 * n, "project", "Same") for n in range(101)),
        (500, "project", "Late"),
        (1, "view", "Same"),
    ]
    assert run(
        "catalog_paged_lookup", report_catalog=[*catalog, (900, "workbook", "Same")]
    ) == [
        ("project", "Late", 500, 1, 2, None),
        ("project", "Same", 200, 101, 2, 198),
        ("workbook", "Same", 900, 1, 1, 900),
    ]


def test_view_id_lookup_and_workbook_pdf_requests(run):
    catalog = [
        (10, "workbook", "Book"),
        (11, "workbook", "Twin"),
        (12, "workbook", "Twin"),
    ]
    catalog += [
        (1, "view", "A b", 10),
        (2, "view", "A b", 10),
        (3, "view", "Old", 11),
        (4, "view", "New", 12),
    ]
    assert run("view_id_lookup", report_catalog=catalog) == [
        ("Book", "A b", 10, 2, 1, 2),
        ("Twin", "New", 12, 4, 2, 1),
    ]
    configs = [
        config(
            "workbook",
            "a",
            viewNames=views("A b") + views("A b", "a b", view_format="PDF_and_CSV"),
        ),
        config(
            "workbook", "b", viewNames=views("A b", view_format="PDF"), bucketFolder=...
        ),
        config(
            "workbook",
            "c",
            viewNames=views("New", view_format="PDF"),
            workbookName="Twin",
        ),
    ]
    assert run("workbook_pdf_requests", config_files=configs) == [
        ("workbook/a.json", 1, "A b", 2, "requested", "A b.pdf", "mail/a/A b.pdf"),
        ("workbook/a.json", 2, "a b", None, "not_found", None, None),
        ("workbook/b.json", 0, "A b", 2, "requested", "A b.pdf", None),
        ("workbook/c.json", 0, "New", None, "not_found", None, None),
    ]


def test_job_task_plan(run):
    configs = [
        config("bulk_upload", "b", table="t"),
        config("row_upsert", "r", table="t"),
        config("dashboard", "d"),
    ]
    configs += [
        config("workbook", "w", viewNames=views("A b", "A_b", None)),
        config("row_upsert", "x", splits="2"),
    ]
    tasks = run("job_task_plan", config_files=configs)
    assert [
        (dag_id, task_id.rpartition("_")[2], stage)
        for _, dag_id, task_id, stage in tasks
    ] == [
        *[("b", "t", 1), ("b", "0", 2), ("b", "1", 3)],
        *[("d", "bucket", 1), ("d", "email", 2)],
        *[("r", "t", 1), ("r", "0", 2), ("r", "1", 2)],
        *[("w", "email", 2), ("w", "b", 1)],
    ]


def test_refresh_precondition_uris_and_refresh_slug_collisions(run):
    rows = make_sheet_rows(
        ["Table Name", "Schema", "DataSet", "Name"],
        ["fees", "origins-prod", "billing", "A/B (x)"],
        ["fees", "other", "billing", "a and b x"],
        ["", "core-prod", None, "A/B (x)"],
        ["tips", "core-prod", "marts"],
    )
    assert run("refresh_precondition_uris", sheet_rows=rows) == [
        (
            SHEET_URL,
            1,
            "A/B (x)",
            "fees_loaded",
            "{{params.datasets.billing_do}}.fees",
            True,
        ),
        (SHEET_URL, 2, "a and b x", "fees_loaded", None, False),
        (SHEET_URL, 3, "A/B (x)", "_loaded", "{{params.datasets.}}.", True),
    ]
    assert run("refresh_slug_collisions") == [
        (SHEET_URL, "a_and_b_x", ["A/B (x)", "a and b x"], 3)
    ]
