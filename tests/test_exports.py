import gzip
import json
import os
from datetime import timedelta
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from sparkbi.exports.billing import billing_allowlist_export
from sparkbi.exports.extracts import add_extract_column
from sparkbi.exports.fragments import (
    FragmentLayout,
    export_fragments,
    fragment_export,
    fragment_export_resume,
    single_fragment_rows,
)
from sparkbi.exports.tables import gzip_table_export, named_table_export
from sparkbi.exports.verification import fragment_content_audit
from sparkbi.sources.tables import read_table
from tests.awkward_tables import EDGE_CASE_TABLES, EDGE_CASE_STRINGS
from tests.rows import NOON, line, make_poll
from tests.support import (
    list_output_files,
    get_final_plan,
    read_csv_records,
    collect_sorted,
    spark_settings,
    read_stored_rows,
    write_folder,
)


def read_line_ids(target, path):
    return sorted(int(record[0]) for record in read_csv_records(Path(target, path))[1:])


def test_export_writes_one_file_per_fragment_and_skips_path_collisions(
    spark, tables, target
):
    tables.add("status_polls", [make_poll(1, "settlement_lines")])
    edge_case_rows = [
        line(n, description=text) for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    other_rows = [
        line(50, "a", name="shared.csv"),
        line(51, "b", name="shared.csv"),
        *[line(52, None, None, "n.csv")] * 2,
    ]
    manifest_df = fragment_export(
        spark, tables.add("settlement_lines", edge_case_rows + other_rows), target
    )
    assert list_output_files(target) == [
        "exports/weekly/2022-09-11/p.csv",
        "exports/weekly/None/n.csv",
    ]
    header, *records = read_csv_records(f"{target}/exports/weekly/2022-09-11/p.csv")
    assert header == ["line_id", *tables.schemas["settlement_lines"].names[4:]]
    assert {int(r[0]): r[header.index("description")] for r in records} == {
        n: text or "" for n, text in enumerate(EDGE_CASE_STRINGS)
    }
    assert read_line_ids(target, "exports/weekly/None/n.csv") == [52, 52]
    assert set(
        read_stored_rows(target, "_reports/manifest", *manifest_df.columns)
    ) == set(collect_sorted(manifest_df))

    fragment_export(
        spark, tables.add("settlement_lines", [line(53, None, None, "n.csv")]), target
    )
    assert read_line_ids(target, "exports/weekly/None/n.csv") == [52, 52, 53]


def test_skewed_partner_key_is_exported_to_single_file(spark, tables, target):
    tables.add("status_polls", [make_poll(1, "settlement_lines")])
    partners = ["hot" if n % 3 == 0 else str(n % 20) for n in range(600)]
    data_dir = tables.add(
        "settlement_lines",
        [line(n, key, name=f"Q3: {key}.csv") for n, key in enumerate(partners)],
    )
    with spark_settings(spark, {"spark.sparkbi.rowsPerChunk": 7}):
        manifest = collect_sorted(
            fragment_export(spark, data_dir, target, folder="out/_x"),
            "path",
            "row_count",
        )
    assert manifest == [
        (path, len(read_line_ids(target, path))) for path in list_output_files(target)
    ]
    assert read_line_ids(target, "out/_x/2022-09-11/Q3: hot.csv") == list(
        range(0, 600, 3)
    )
    assert all(
        path == stored_path
        for path, stored_path in read_stored_rows(
            target, "_reports/manifest", "path", "stored_as"
        )
    )


def test_new_path_collision_marks_existing_file_as_outdated(spark, tables, target):
    tables.add("status_polls", [make_poll(1, "settlement_lines")])
    for line_id, partner in enumerate("pq"):
        fragment_export(
            spark, tables.add("settlement_lines", [line(line_id, partner)]), target
        )
    assert (
        read_stored_rows(target, "_reports/manifest", "status", "stored_as")
        == [("collision", None)] * 2
    )
    assert read_stored_rows(target, "_reports/manifest_outdated") == [
        ("exports/weekly/2022-09-11/p.csv",)
    ]


def test_resumed_export_detects_existing_files_by_listing_target(spark, tables, target):
    data_dir = tables.add(
        "settlement_lines", [line(1, "p", country="A"), line(2, "q", country="B")]
    )
    write_folder(Path(target), {"drop/2022-09-11/A": "kept"})
    for expected in ([("drop/2022-09-11/B", "q", "missing", 1)], []):
        assert (
            collect_sorted(
                fragment_export_resume(
                    spark, data_dir, target, None, name="country", folder="drop"
                )
            )
            == expected
        )


def test_export_is_skipped_while_latest_poll_status_is_not_terminal(
    spark, tables, target
):
    running_poll = make_poll(
        1, "settlement_lines", '{"status": "RUNNING"}', NOON + timedelta(seconds=1)
    )
    tables.add("status_polls", [running_poll, make_poll(2, "settlement_lines")])
    manifest_df = fragment_export(
        spark, tables.add("settlement_lines", [line(1)]), target
    )
    assert manifest_df.columns == [
        "partner_key",
        "week_file",
        "send_file_name",
        "path",
        "row_count",
        "status",
    ]
    assert manifest_df.isEmpty() and not os.path.exists(target)


def test_export_supports_custom_partition_and_file_name_columns(spark, target):
    df = spark.sql(
        "SELECT id AS `shop id`, DATE'2022-09-11' AS week, 'x' AS line, 'hidden' AS secret FROM range(2)"
    )
    with pytest.raises(ValueError, match="'Secret'"):
        export_fragments(
            df, target, FragmentLayout("shop id", "week", "shop id", ["Secret"])
        )
    assert not os.path.exists(target)
    export_fragments(
        df, target, FragmentLayout("shop id", "week", "shop id", ["secret"], "drop")
    )
    assert (
        Path(target, "drop/2022-09-11/1").read_text()
        == "shop id,week,line\n1,2022-09-11,x\n"
    )


def test_resumed_export_skips_completed_files(spark, tables, target):
    folder = "exports/weekly/2022-09-11"
    listing = {
        "done": (4, NOON),
        "empty": (0, NOON),
        "stale": (4, NOON - timedelta(hours=1)),
    }
    write_folder(Path(target, folder), dict.fromkeys(listing, "kept"))
    tables.add(
        "bucket_objects",
        [
            (f"{folder}/{name}", "partner-drop", *metadata)
            for name, metadata in listing.items()
        ],
    )
    names = [*listing, "missing"]
    pending_df = fragment_export_resume(
        spark,
        tables.add(
            "settlement_lines", [line(n, name=name) for n, name in enumerate(names)]
        ),
        target,
    )
    assert collect_sorted(pending_df, "path", "reason") == [
        (f"{folder}/{name}", name) for name in sorted(names[1:])
    ]
    assert Path(target, folder, "done").read_text() == "kept"
    assert [read_line_ids(target, f"{folder}/{name}") for name in names[1:]] == [
        [1],
        [2],
        [3],
    ]


def test_content_audit_detects_modified_missing_and_unexpected_files(
    spark, tables, target
):
    names = ["Q3: chunks.csv", "changed.csv", "lost.csv", ".hidden"]
    data_dir = tables.add(
        "settlement_lines", [line(n, name=names[n % 4], country="") for n in range(24)]
    )
    with spark_settings(spark, {"spark.sparkbi.rowsPerChunk": 6}):
        tables.add(
            "settlement_lines", [line(100 + n, name=names[0]) for n in range(20)]
        )
        export_fragments(read_table(spark, data_dir, "settlement_lines"), target)
    folder = Path(target, "exports/weekly/2022-09-11")
    (folder / "changed.csv").write_text(
        (folder / "changed.csv").read_text().replace('""', "", 1)
    )
    (folder / "lost.csv").rename(folder / "stray.csv")
    audit = {
        Path(path).name: tuple(rest)
        for path, *rest in collect_sorted(
            fragment_content_audit(spark, data_dir, target)
        )
    }
    assert audit == {
        ".hidden": (6, 6, "equal"),
        "Q3: chunks.csv": (26, 26, "equal"),
        "changed.csv": (6, 6, "different"),
        "lost.csv": (6, 0, "missing"),
        "stray.csv": (0, 6, "unexpected"),
    }


def test_content_audit_matches_escaped_file_names(spark, tables, target):
    data_dir = tables.add("settlement_lines", EDGE_CASE_TABLES["settlement_lines"])
    assert {
        verdict
        for *_, verdict in collect_sorted(
            fragment_content_audit(spark, data_dir, target)
        )
    } == {
        "missing",
        "withheld",
    }
    manifest = collect_sorted(
        export_fragments(read_table(spark, data_dir, "settlement_lines"), target),
        "path",
        "status",
    )
    expected = {
        path: "equal" if status == "written" else "withheld"
        for path, status in manifest
    }
    assert (
        dict(
            collect_sorted(
                fragment_content_audit(spark, data_dir, target), "path", "verdict"
            )
        )
        == expected
    )


def test_single_fragment_filter_handles_nulls_and_quotes_and_is_pushed_down(
    spark, tables
):
    data_dir = tables.add(
        "settlement_lines", [line(1, "d'Alba"), line(2, None), line(3, "None")]
    )
    assert collect_sorted(
        single_fragment_rows(spark, data_dir, "d'Alba"), "line_id"
    ) == [(1,)]
    assert collect_sorted(single_fragment_rows(spark, data_dir, None), "line_id") == [
        (2,)
    ]
    assert "PushedFilters: [EqualNullSafe(partner_key,x)]" in get_final_plan(
        single_fragment_rows(spark, data_dir, "x")
    )


def test_billing_export_reports_status_for_each_allowlisted_account(
    spark, tables, target
):
    account_files = [(1, "first"), (1, "later"), (2, "same"), (3, "same"), (9, "first")]
    lines = [
        line(n, billing_info_id=account, anonymized_file_name=name)
        for n, (account, name) in enumerate(account_files)
    ]
    billing_allowlist_export(
        spark, tables.add("settlement_lines", lines), target, accounts=[1, 2, 3, 4, 4]
    )
    assert list_output_files(target) == ["exports/billing/None/first.csv"]
    assert read_line_ids(target, "exports/billing/None/first.csv") == [0, 1]
    assert read_stored_rows(
        target, "_reports/accounts", "billing_info_id", "status"
    ) == [
        (1, "saved"),
        (2, "withheld"),
        (3, "withheld"),
        (4, "without_lines"),
    ]


def test_reports_with_same_path_are_merged_into_one_file(spark, tables, target):
    lines = [
        line(1, folder_name="fees"),
        line(2, folder_name="fees", material="None", description="a\nb"),
    ]
    named_table_export(spark, tables.add("settlement_lines", lines), target)
    assert read_line_ids(target, "exports/reports/fees/fees_None.csv") == [1, 2]
    assert read_stored_rows(target, "_reports/receipts", "row_count", "verified") == [
        (2, True)
    ]


def test_gzip_export_writes_configured_tables_in_full_and_overwrites_on_rerun(
    spark, tables, target, tmp_path
):
    lines = EDGE_CASE_TABLES["settlement_lines"]
    write_folder(
        tmp_path,
        {
            "export.json": json.dumps(
                {"tables": ["settlement_lines", "ads_extract"], "target": target}
            )
        },
    )
    for copies in (1, 2):
        exports = gzip_table_export(
            spark,
            tables.add("settlement_lines", lines),
            config=f"{tmp_path}/export.json",
        ).collect()
        assert [(export.path, export.row_count) for export in exports] == [
            ("settlement_lines.csv.gz", copies * len(lines)),
            ("ads_extract.csv.gz", 0),
        ]
    for export in exports:
        part_files = list(Path(target, export.path).glob("part-*"))
        assert export.size_bytes == sum(
            part_file.stat().st_size for part_file in part_files
        )
        assert export.header == ",".join(tables.schemas[export.table_name].names)
        assert {
            gzip.decompress(part_file.read_bytes()).decode().split("\n")[0]
            for part_file in part_files
        } == {export.header}


def test_failed_extract_load_preserves_published_table(spark, target):
    extract_df = spark.sql("SELECT '03' AS priority, 1.0D AS clicks")
    add_extract_column(extract_df, target, "old", "new", "note", "priority")
    assert read_stored_rows(target, "_reports/load_counts") == [(1,)]
    assert [
        part_file.read_text() for part_file in Path(target, "old.csv").glob("part-*")
    ] == ["priority,clicks\n03,1.0\n"]
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD_IN_PARSING"):
        add_extract_column(
            extract_df,
            target,
            "old",
            "new",
            "note",
            "priority",
            "priority string, note string, clicks long",
        )
    assert read_stored_rows(target, "new") == [("03", "", 1.0)]


@pytest.mark.parametrize(
    "names", [("old", "note", "a"), ("new", "A", "a"), ("new", "note", "missing")]
)
def test_add_extract_column_rejects_name_conflicts_and_missing_reference_column(
    spark, target, names
):
    with pytest.raises(ValueError):
        add_extract_column(spark.sql("SELECT 1 AS a"), target, "old", *names)
    assert not os.path.exists(target)
