"""Small tables covering all known edge cases. The malformed JSON and CSV strings are synthetic test data."""

from datetime import date, datetime, timedelta

from tests.rows import (
    DAY,
    FINALIZED,
    NOON,
    ERROR_RESPONSE,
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

EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    "NULL",
    "None",
    'say "hi", ok',
    "a\r\nb\rc\nd",
    "\\",
    "\\\\tn\\\tn",
    "\N{LINE SEPARATOR}😀é",
    "#",
    '"',
]

# A timestamp in New York's DST gap, and a pre-epoch timestamp with sub-millisecond precision.
DST_GAP_TIMESTAMP = datetime(2022, 3, 13, 2, 30, 0, 999_999)
BEFORE_EPOCH = datetime(1969, 12, 31, 23, 59, 59, 999_500)

FORMATTED_NUMBERS = [
    "$1,234.50",
    " 4.2% ",
    ".5",
    "5.",
    "-1e3",
    "1.234,50",
    "",
    "$ ",
    None,
]
INVALID_NUMBERS = [
    "NaN",
    "4d",
    "(12.50)",
    "1e999",
    "٣",
    "1\n",
    "\t1",
    "0x10",
    ".",
    "Infinity",
]

RESPONSE_BODIES = [
    None,
    "",
    "null",
    "[]",
    '"FINALIZED"',
    "<html>",
    '{"status": "FINALIZED", "message": "success", "cut',
    '{"status": "FINALIZED", "message": "success"} trailing',
    '{"status": "FINALIZED", "message": "success"},"error":"cut"',
    "{'status': 'FINALIZED', 'message': 'success'}",
    '[{"status": "FINALIZED", "message": "success"}]',
    '{"job": {"status": "FINALIZED", "message": "success"}}',
    '{"Status": "FINALIZED", "Message": "success"}',
    '{"status": "FINALIZED ", "message": "Success", "error": 5}',
    ' {"status": "fin\\u0061lized", "message": "succ\\u0065ss", "error": "soft"}\n',
    '{"status": "", "message": 7, "title": "Seven"}',
    '{"status": null, "error": "down", "message": ["success"]}',
    '{"status": 200}',
    '{"status": 202, "title": true}',
    '{"status": "200"}',
    '{"status": 200.5}',
    '{"status": {"code": 200}, "message": "success"}',
]

REPORT_HEADER = "order_id,business_partner,order_date,amount,currency,reason"
REPORT_LINES = [
    '1,2,2022-08-01,3.5,XVA,"late, ""very"""',
    "1,9,2022-08-01,3.5,XVA,repeated order",
    '"2","",2022-08-01,-0.5,,quoted',
    "3,12.0,2022-08-01,1,XVA,",
    "4,1,2022-02-30,1,XVA,",
    "5,1,2022-8-01,1e3,XVA,",
    "6,1,2022-08-01,.5,XVA,",
    "99999999999999999999,1,,,,",
    " 7,1,,,,",
    ",,,,,",
    "",
    "",
    '8,1,2022-08-01,1,XVA,"cut',
    '9,1,2022-08-01,1,XVA,stray"quote',
    "10,1,2022-08-01,1,XVA,one,more",
    '11,1,2022-08-01,1,XVA,"' + 'long ""text"" ' * 3000 + '"',
]

EDGE_CASE_TABLES = {
    "settlement_lines": [
        *(
            line(
                n,
                "chain-001",
                description=text,
                country=text,
                amount=n / 7,
                billing_info_id=1001,
                folder_name=text,
            )
            for n, text in enumerate(EDGE_CASE_STRINGS)
        ),
        *[
            line(
                20,
                "twice",
                name="t.csv",
                country="Valdoria",
                amount=1e-7,
                billing_info_id=1002,
                material="M",
            )
        ]
        * 2,
        line(
            21,
            None,
            None,
            None,
            ordered_at=DST_GAP_TIMESTAMP,
            loaded_at=DST_GAP_TIMESTAMP,
            folder_name="None",
        ),
        line(22, "x", "None", "None", ordered_at=BEFORE_EPOCH, country="Valdoria"),
        line(
            23,
            "",
            "",
            "",
            billing_info_id=1017,
            folder_name="../up",
            anonymized_file_name="a",
        ),
        line(
            24,
            "x",
            "..",
            "../../escape.csv",
            billing_info_id=1017,
            anonymized_file_name="b",
        ),
        line(25, "x", "2022", "09", country="Norvena", amount=1.5e300),
        line(26, "x", "2022/09", "11.csv", loaded_at=datetime(2022, 9, 11, 23, 59, 59)),
        line(27, "CHAIN-001", name="n" * 300 + ".csv"),
        line(28, "x", name="empty.csv"),
        line(29, "x", name="stale.csv"),
    ],
    "bucket_objects": [
        ("exports/weekly/2022-09-11/p.csv", "partner-drop", 5, NOON),
        ("exports/weekly/2022-09-11/t.csv", "elsewhere", 5, NOON),
        ("exports/weekly/2022-09-11/empty.csv", "partner-drop", 0, BEFORE_EPOCH),
        (
            "exports/weekly/2022-09-11/stale.csv",
            "partner-drop",
            5,
            NOON - timedelta(microseconds=1),
        ),
        ("exports/weekly/orphan.csv", "partner-drop", 0, NOON),
        ("exports/weekly/2022-09-11/", "partner-drop", 0, NOON),
        *(
            (name, "b", size, datetime(2022, 9, 17 + size % 2))
            for size, name in enumerate(
                [
                    "mail/d1/",
                    "mail/d1",
                    "mail/d1/a.csv",
                    "mail/d1/x//a.csv",
                    "mail/d1/.csv",
                    "mail/d1/..a.pdf",
                ]
                + [
                    "mail/d1/a.CSV",
                    "mail/d1/a.csv.zip",
                    "mail/d1/a.",
                    "mail/d12/b.csv",
                    "mail/d%/c\n.csv",
                ]
                + ["top", "/r.csv"]
            )
        ),
    ],
    "view_measures": measures(
        *(
            (10, f"b{n // 2}", ["Rating", "Orders"][n % 2], text)
            for n, text in enumerate(FORMATTED_NUMBERS)
        ),
        (10, "b0", "orders", "1"),
        (10, "b9", 'Odd, "name"', "1"),
        (10, "b8", None, "1"),
        (10, None, "Orders", "2", "Costa Añil", None),
        (10, "", "Orders", "3", None, DAY),
        *((11, f"b{n}", "Orders", text) for n, text in enumerate(INVALID_NUMBERS)),
        *((12, None, "Orders", text) for text in ("1", "1", None)),
        *((12, "b", name, "2") for name in ("Orders", "Other", "Other")),
        *((12, "c", "Rating", text) for text in ("1", "4")),
        *((13, text, None, None) for text in EDGE_CASE_STRINGS * 2),
        *((14, "b", name, None) for name in (None, None, "Orders")),
    ),
    "file_lines": [
        *make_file_lines(
            "fees_2022-08-07.csv", "compare", REPORT_HEADER, *REPORT_LINES
        ),
        *make_file_lines(
            "20220809_040000-fees_2022-08-07.csv",
            "compare",
            REPORT_HEADER.upper(),
            *reversed(REPORT_LINES[:2]),
            "2,,2022-08-01,-0.5,,quoted",
            *["3,12,2022-08-01,1,xva, "] * 3,
            ",1,,,,",
        ),
        *make_file_lines(
            "20220810_040000-fees_2022-08-07.csv",
            "compare",
            *reversed(REPORT_LINES),
            REPORT_HEADER,
        ),
        *make_file_lines("plain.csv", "compare", "a", "a", "b"),
        *make_file_lines("20220810_040000-plain.csv", "compare", "b", "a"),
        *make_file_lines("20220811_040000-20220810_040000-plain.csv", "compare", "c"),
        *make_file_lines("20220810_040000-lost.csv", "compare", "a"),
        *make_file_lines("lost.csv", "views", "Only", "", "1", '""'),
        *make_file_lines(
            "long.csv",
            "views",
            'Measure Values,"Zone, area",Measure Names',
            *[
                '"$1,000",n,Sales',
                "2,n,",
                "3,,Orders",
                ",s,Sales",
                "too,short",
                '"cut,s,Orders',
            ],
        ),
        *make_file_lines(
            "no dimensions.csv", "views", "Measure Names,Measure Values", "Orders,"
        ),
        *make_file_lines(
            "repeat.csv", "views", "A,Measure Names,Measure Values", "a,m,1", '"a",m,1'
        ),
        *make_file_lines("values.csv", "views", "A,Measure Values", "a,1"),
        *make_file_lines("twin.csv", "views", "A,A", "1,2"),
        *make_file_lines("broken.csv", "views", 'A,"B', "1,2"),
        *make_file_lines("headless.csv", "views", "1,2", first=1),
        *make_file_lines("bare.csv", "views", "A,Measure Names,Measure Values"),
        *make_file_lines(
            "types.csv",
            "views",
            "Measure Names,b,c,d,e,f,g",
            "TRUE,+007,9223372036854775808,1.,,1,true",
            "false,-9223372036854775808,1,1e400,, 1,1",
        ),
    ],
    "user_attributes": [
        *(
            make_user(n << 34, "70000000000001", n % 2, store_name=text, email=text)
            for n, text in enumerate(EDGE_CASE_STRINGS, 1)
        ),
        make_user(-(2**63), "007", last_order_at=BEFORE_EPOCH, opted_in=True),
        make_user(-1, "7", last_order_at=DST_GAP_TIMESTAMP, order_count=2**62),
        make_user(0, "7", 1, last_order_at=DST_GAP_TIMESTAMP, order_count=2**62),
        make_user(65535, "7", 5, country=""),
        make_user(65536, None, 3),
        make_user(65537, "", 1),
        make_user(65538, "007", 5),
        make_user(2**63 - 1, "70000000000002", -400, user_id="a/b c"),
    ],
    "delivery_log": [
        *(
            make_call(
                100 * service_index + n,
                EDGE_CASE_STRINGS[n % 3],
                body,
                service=service,
                split_no=n % 4,
                latency_ms=n or None,
            )
            for service_index, service in enumerate(
                ["track", "profile", "import", "unknown"]
            )
            for n, body in enumerate(RESPONSE_BODIES)
        ),
        *[make_call(500, "7", ERROR_RESPONSE)] * 3,
        *(
            make_call(501 + n, "007", body, split_no=n)
            for n, body in enumerate(RESPONSE_BODIES[:4])
        ),
        make_call(510, "70000000000001", sent_at=NOON - timedelta(days=1)),
        make_call(
            511, "70000000000001", sent_at=datetime(2022, 9, 13, 23, 59, 59, 999_999)
        ),
        make_call(512, "70000000000001", day=1, sent_at=datetime(2022, 9, 15)),
        make_call(513, "7", day=9, sent_at=DST_GAP_TIMESTAMP + timedelta(hours=3)),
        make_call(514, "7", day=10, sent_at=DST_GAP_TIMESTAMP),
        make_call(515, "7", day=11, sent_at=BEFORE_EPOCH),
    ],
    "status_polls": [
        *(make_poll(n, f"t{n}", body) for n, body in enumerate(RESPONSE_BODIES)),
        make_poll(50, "settlement_lines", '{"status": "RUNNING"}'),
        make_poll(51, "settlement_lines"),
        make_poll(52, "user_attributes", at=NOON + timedelta(hours=3)),
        make_poll(53, "user_attributes", None),
        make_poll(54, "user_attributes", None, dataset="other"),
        make_poll(
            55,
            "user_attributes",
            FINALIZED,
            NOON + timedelta(hours=3, microseconds=1),
            "other",
        ),
        make_poll(56, "t0", at=DST_GAP_TIMESTAMP + timedelta(hours=2)),
        make_poll(
            57, "t0", None, at=DST_GAP_TIMESTAMP - timedelta(hours=1, minutes=30)
        ),
    ],
    "sheet_rows": [
        *make_sheet_rows(
            [*SHEET_HEADER, "Name"],
            [
                "Éxito A/B (Owner's)",
                "",
                "Data",
                "core-prod",
                "outbound",
                "t0",
                "0 6 * * *",
                "second name",
            ],
            ["Éxito A/B (Owner's)", "workbook", "Other", "origins-prod", "x", "gone"],
            ["éxito a_and_b owners", None, "", "core-prod", "outbound", "t0"],
            ["éxito a_and_b owners", None, "", "core-prod", "outbound", "t0"],
            [
                "Ready: yes #1\u0085",
                "workbook",
                "Data",
                "core-prod",
                "outbound",
                "settlement_lines",
            ],
            [" "],
            ["", "workbook"],
            [],
        ),
        *make_sheet_rows(["Table Name", "Name"], ["t", "Moved"], ["t"], url="short"),
        *make_sheet_rows(["Headless"], url="a/b/c/d/e//g", first=3),
    ],
    "ads_extract": [
        *(
            {
                "date_day": date(2022, 1, 1 + n),
                "site": text,
                "priority": "03",
                "clicks": 0.1 * n,
            }
            for n, text in enumerate(EDGE_CASE_STRINGS)
        ),
        *[{}] * 2,
        {
            "site": "NA",
            "orders_cre": 5e-324,
            "orders_print_cre": float("inf"),
            "orders_views_cre": float("nan"),
        },
    ],
    "report_catalog": [
        (1, "project", "Top", None),
        *(
            (n, "project", "Nested/" + "x" * (n % 2), n - 1 if n > 100 else 1)
            for n in range(100, 210)
        ),
        (2, "project", "Loop", 3),
        (3, "project", "Loop", 2),
        (4, "project", "Self", 4),
        (5, "workbook", "Book", 2),
        (6, "workbook", "Twin", 999),
        (7, "workbook", "Twin", 1),
        *((n, "view", f"View {n}", 5) for n in range(10, 16)),
        (9, "view", "View 10", 5),
        (16, "view", "View 10", 6),
        (17, "view", "View 10", 7),
        (18, "view", "Loose", None),
        (50, "dashboard", "SALES", 1),
        (51, "dashboard", "Sales", 1),
        (52, "dashboard", "Éxito", 1),
    ],
    "dashboard_tiles": [
        make_tile(1, "By country", country=None, partner_key=""),
        make_tile(2, "By country", country="Valdoria , Norvena,Valdoria"),
        make_tile(3, "", None, partner_key="chain-001"),
        make_tile(4, None),
        make_tile(5, "Unknown field", channel="web"),
        make_tile(6, "No text", "amount", line_id=""),
        make_tile(7, "Number", line_id="20"),
        make_tile(8, "Case", "Country", country=" "),
        (9, 50, "No filters", "partner_key", None),
        (
            10,
            50,
            "Twice",
            "country",
            [
                {"field": "country", "allowed": text}
                for text in ("Valdoria,NULL", "NULL,#,x")
            ],
        ),
        (11, 50, "Nameless", "country", [None, {"field": None, "allowed": "x"}]),
        make_tile(12, "Other board", dashboard=52, country=""),
    ],
    "config_files": [
        config(
            "dashboard",
            "d1",
            emails=[" A@Example.com", None, "a@example.com", ""],
            filesFormat="PDF_and_CSV",
        ),
        config(
            "dashboard",
            "copy",
            dagId="d1",
            bucketFolder="mail/d1",
            emails=[],
            emailSubject=...,
        ),
        config(
            "dashboard",
            "d%",
            filesFormat="PDF_and_CSV",
            csvFilter={
                "partner_key": "x, twice",
                "none": "x",
                "amount": 5,
                "country": "Valdoria",
                "material": None,
            },
            pdfFilter={"Z ~*&=": "é/😀 +%7E", "A": ""},
        ),
        config(
            "dashboard",
            "empty",
            lookerName="éXITO",
            csvFilter={"country": "", "city": ""},
            bucketFolder="",
        ),
        config(
            "dashboard",
            "city",
            csvFilter={"city": "Old"},
            bucketFolder=None,
            emails="a@example.com",
        ),
        config(
            "dashboard",
            "text",
            csvFilter="""{'b': "d'Alba, ,x", "a": 'say "hi"', 'n': 1}""",
            pdfFilter="{'cut': 'x'",
        ),
        config("dashboard", "escapes", csvFilter=repr({"a\nb": "\\ ' \"", "": ""})),
        config(
            "dashboard", "forms", csvFilter=["x"], pdfFilter=None, lookerName=7, dagId=7
        ),
        config(
            "dashboard",
            "gone",
            lookerName="Sales ",
            csvFilter={},
            pdfFilter="",
            filesFormat="PDF",
        ),
        config(
            "workbook",
            "w1",
            viewNames=[
                *views("View 10", view_format="PDF"),
                *views(*(f"View {n}" for n in range(10, 17))),
            ],
        ),
        config(
            "workbook",
            "w2",
            viewNames=[None, *views("View 13", "View_13", None)],
            bucketFolder=...,
        ),
        config("workbook", "w3", workbookName="Twin", viewNames=views("View 10")),
        config("workbook", "w4", viewNames="View 10"),
        *(
            config("row_upsert", f"r{n}", table=f"t{n}")
            for n in range(len(RESPONSE_BODIES) + 1)
        ),
        *(
            config("bulk_upload", f"b{n}", splits=splits)
            for n, splits in enumerate([3, "3", 0, -1, 2.5, True, None])
        ),
        config("bulk_upload", "no table", table=5),
        config("unknown", "u", scheduleInterval=...),
        ("dashboard/upper.JSON", "dashboard", "{}"),
        *(
            (f"dashboard/broken {n}.json", "dashboard", body)
            for n, body in enumerate(RESPONSE_BODIES[1:10])
        ),
    ],
}
