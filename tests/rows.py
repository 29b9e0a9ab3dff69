"""Builders for input rows. All names, addresses and responses in the tests are synthetic."""

import json
from datetime import date, datetime, timedelta

DAY = date(2022, 9, 12)
NOON = datetime(2022, 9, 12, 12)
SUCCESS_RESPONSE = '{"message": "success"}'
ERROR_RESPONSE = '{"message": "invalid attribute", "status": 503}'
FINALIZED = '{"status": "FINALIZED"}'
SHEET_URL = "https://sheets.example.com/spreadsheets/d/abc/edit"
SHEET_HEADER = [
    "Name",
    "Type",
    "Project",
    "Schema",
    "DataSet",
    "Table Name",
    "schedule_interval",
]


def line(line_id, partner="p", week="2022-09-11", name="p.csv", **overrides):
    fragment = {"partner_key": partner, "week_file": week, "send_file_name": name}
    return {"line_id": line_id, **fragment, "loaded_at": NOON, **overrides}


def make_user(record_id, key="u", day=0, **overrides):
    partition = DAY + timedelta(days=day)
    keys = {
        "record_id": record_id,
        "external_id": key,
        "user_id": key,
        "table_partition": partition,
    }
    return {**keys, "email": "user@example.com", **overrides}


def make_call(call_id, key="u", body=SUCCESS_RESPONSE, day=0, **overrides):
    run = {
        "service": "track",
        "table_partition": DAY + timedelta(days=day),
        "split_no": 0,
        "attempt": 1,
    }
    return {
        "call_id": call_id,
        **run,
        "user_key": key,
        "sent_at": NOON + timedelta(days=day),
        "body": body,
        **overrides,
    }


def make_poll(poll_id, table, body=FINALIZED, at=NOON, dataset="outbound"):
    return poll_id, "core-prod", dataset, table, at, body


def measures(*rows):
    """Build numbered rows from ``(view, branch, measure, value)``, optionally followed by a country and a date."""
    return [
        (line_id, view, *(country_and_date or ("Valdoria", DAY)), branch, name, value)
        for line_id, (view, branch, name, value, *country_and_date) in enumerate(rows)
    ]


def make_file_lines(name, folder, *lines, first=0):
    return [(name, folder, line_no, text) for line_no, text in enumerate(lines, first)]


def make_sheet_rows(*rows, url=SHEET_URL, first=0):
    return [(url, row_no, cells) for row_no, cells in enumerate(rows, first)]


def make_tile(tile_id, title, dimension="country", dashboard=50, **filters):
    return (
        tile_id,
        dashboard,
        title,
        dimension,
        [{"field": key, "allowed": value} for key, value in filters.items()],
    )


def config(kind, name, **overrides):
    """Build a complete config of the given kind. Pass ``...`` as a value to omit that key."""
    mail = {
        "bucketName": "b",
        "bucketFolder": f"mail/{name}",
        "emails": ["a@example.com"],
        "emailSubject": "Figures",
    }
    source = {
        "project": "core-prod",
        "dataset": "outbound",
        "table": "user_attributes",
        "splits": 2,
    }
    no_filter = {"none": {}}
    defaults = {
        "dashboard": {
            "lookerName": "Sales",
            "csvFilter": no_filter,
            "pdfFilter": no_filter,
            "filesFormat": "CSV",
            **mail,
        },
        "workbook": {"workbookName": "Book", "viewNames": [], **mail},
        "bulk_upload": source,
        "row_upsert": {**source, "apiCredentialsInAirflow": "variable"},
    }
    document = {
        "dagId": name,
        "scheduleInterval": "0 6 * * *",
        **defaults.get(kind, {}),
        **overrides,
    }
    return (
        f"{kind}/{name}.json",
        kind,
        json.dumps({k: v for k, v in document.items() if v is not ...}, indent=2),
    )


def views(*names, view_format="CSV"):
    return [{"view_name": name, "view_format": view_format} for name in names]
