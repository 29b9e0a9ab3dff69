from pathlib import Path

from sparkbi.views.download_means import view_csv_mean_pivot
from sparkbi.views.downloads import view_csv_normalize
from sparkbi.views.exports import (
    country_pivot_export,
    view_mean_pivot_export,
    view_row_index,
)
from sparkbi.views.measures import measure_pivot_strict
from sparkbi.views.workbooks import workbook_view_export
from tests.rows import DAY, config, measures, views
from tests.support import (
    list_output_files,
    collect_sorted,
    read_stored_rows,
    write_folder,
)

LINES = measures(
    (1, "south", "Sales", "$1,000"),
    (1, "north", "Orders", "3"),
    (1, "north", "Sales", "$5"),
    (1, "far", "Orders", "9", "Arland", DAY),
    (2, "north", "Orders", "1"),
    (2, "north", "Orders", "2"),
    (2, "north", "Rating", "4"),
    (3, "b", None, None),
    (3, "a", None, None),
    (4, "north", "Orders", "n/a"),
)


def read_output_files(target):
    return {
        name: Path(target, name).read_text().splitlines()
        for name in list_output_files(target)
    }


def test_strict_pivot_quarantines_all_lines_of_ambiguous_row(spark, tables, target):
    measure_pivot_strict(spark, tables.add("view_measures", LINES), target)
    assert read_stored_rows(target, "_reports/ambiguous_lines", "line_id") == [
        (4,),
        (5,),
        (6,),
    ]


def test_country_export_writes_long_and_sorted_wide_formats(spark, tables, target):
    country_pivot_export(
        spark, tables.add("view_measures", LINES), target, countries=["Valdoria"]
    )
    files = read_output_files(target)
    assert list(files) == ["long.csv", "wide/view_1.csv", "wide/view_4.csv"]
    assert files["wide/view_1.csv"] == [
        "country,report_date,branch,Sales,Orders",
        "Valdoria,2022-09-12,north,$5,3",
        'Valdoria,2022-09-12,south,"$1,000",',
    ]
    assert [line[:3] for line in files["long.csv"]] == [
        ",li",
        "0,0",
        "1,1",
        "2,2",
        "3,4",
        "4,5",
        "5,6",
        "6,9",
    ]
    assert read_stored_rows(target, "_reports/refused_views") == [(2, 1)]


def test_mean_export_sorts_measures_by_name_and_reports_invalid_values(
    spark, tables, target
):
    view_mean_pivot_export(spark, tables.add("view_measures", LINES), target)
    assert read_output_files(target) == {
        "mean/view_1.csv": [
            "country,report_date,branch,Orders,Sales",
            "Arland,2022-09-12,far,9.0,",
            "Valdoria,2022-09-12,north,3.0,5.0",
            "Valdoria,2022-09-12,south,,1000.0",
        ],
        "mean/view_2.csv": [
            "country,report_date,branch,Orders,Rating",
            "Valdoria,2022-09-12,north,1.5,4.0",
        ],
        "mean/view_3.csv": ["country,report_date,branch"],
    }
    assert read_stored_rows(target, "_reports/refused_views") == [(4, "n/a", 1)]


def test_row_index_is_first_column_with_empty_header(spark, tables, target):
    view_row_index(spark, tables.add("view_measures", reversed(LINES)), target)
    assert read_output_files(target)["views/view_3.csv"] == [
        ",country,report_date,branch,measure_names,measure_values",
        "0,Valdoria,2022-09-12,b,,",
        "1,Valdoria,2022-09-12,a,,",
    ]


def test_workbook_export_skips_failed_views_and_path_conflicts(
    spark, tables, target, caplog
):
    tables.add("view_measures", LINES)
    tables.add(
        "report_catalog",
        [(10, "workbook", "Book"), (11, "workbook", "Other"), (4, "view", "Wide", 11)]
        + [
            (view_id, "view", name, 10)
            for view_id, name in enumerate(["Wide", "Doubled", "Plain"], 1)
        ],
    )
    configs = [
        config(
            "workbook", "a", viewNames=views("Doubled", "Gone", "Wide", "Plain", "Wide")
        ),
        config("workbook", "b", viewNames=views("Wide", "Plain")),
        config(
            "workbook",
            "c",
            viewNames=views("Wide"),
            workbookName="Other",
            bucketFolder="mail/b",
        ),
    ]
    workbook_view_export(spark, tables.add("config_files", configs), target)
    files = read_output_files(target)
    assert list(files) == [
        "b/mail/a/Plain.csv",
        "b/mail/a/Wide.csv",
        "b/mail/b/Plain.csv",
    ]
    assert files["b/mail/a/Wide.csv"][:2] == [
        "country,report_date,branch,Sales,Orders",
        "Arland,2022-09-12,far,,9",
    ]
    assert files["b/mail/b/Plain.csv"][1:] == [
        "0,Valdoria,2022-09-12,b,,",
        "1,Valdoria,2022-09-12,a,,",
    ]
    withheld_paths = [
        path
        for is_withheld, path in read_stored_rows(
            target, "_reports/workbook_views", "withheld", "file_path"
        )
        if is_withheld
    ]
    assert withheld_paths == ["workbook/b.json", "workbook/c.json"]
    assert (
        "2 views are withheld, as others claim their file too. One is b/mail/b/Wide.csv"
        in caplog.text
    )


def test_csv_normalize_parses_each_file_with_its_own_header(spark, tmp_path, target):
    downloads = {
        "long.csv": 'Measure Names,"Zone, area",Measure Values\nZ,s,1\nA,n,"2,5"\ncut\n',
        "plain.csv": "Zone,Seats\nn,\n\ns,4\n",
        "doubled.csv": "Measure Names,Measure Values\nA,1\nA,1\n",
        "nameless.csv": "Zone,Measure Values\nn,1\n",
        "twin.csv": "A,A\n",
    }
    view_csv_normalize(
        spark,
        "unused",
        target,
        files_dir=write_folder(tmp_path / "downloads", downloads),
    )
    assert read_output_files(target) == {
        "long.csv": ['"Zone, area",Z,A', 'n,,"2,5"', "s,1,"],
        "plain.csv": [",Zone,Seats", "0,n,", "1,s,4"],
    }
    assert read_stored_rows(target, "_reports/dropped_lines") == [
        ("long.csv", 3, "cut"),
        ("plain.csv", 2, ""),
    ]
    assert read_stored_rows(target, "_reports/refused_files") == [
        ("doubled.csv", "repeated_cell"),
        ("nameless.csv", "values_without_names"),
        ("twin.csv", "repeated_name"),
    ]


def test_csv_mean_pivot_averages_values_and_sorts_by_configured_columns(
    spark, tmp_path, target
):
    lines = [
        'n,B,Z,"$1,000"',
        "n,B,Z,0",
        "n,B,Z,0.5e3",
        "s,A,a,4%",
        "m,B,a,1",
        ",B,Q,1",
        "n,B,Q,",
        "cut",
    ]
    long_csv = "\n".join(["Zone,Country,Measure Names,Measure Values", *lines])
    downloads = dict.fromkeys(["usual.csv", "by zone.csv", "by city.csv"], long_csv) | {
        "bad.csv": "Zone,Measure Names,Measure Values\nn,A,1\n,A,n/a",
        "bare.csv": "Measure Names,Measure Values\nA,1",
        "plain.csv": "Zone,Seats\ns,4\nn,",
    }
    sort_by = {
        "by zone.csv": ["Zone"],
        "by city.csv": ["Zone", "City"],
        "plain.csv": ["City"],
    }
    cells_df = view_csv_mean_pivot(
        spark,
        "unused",
        target,
        write_folder(tmp_path / "downloads", downloads),
        sort_by,
    )
    assert [row[1:] for row in collect_sorted(cells_df) if row[0] == "usual.csv"] == [
        (0, ["s", "A"], 1, "a", 4),
        (1, ["m", "B"], 1, "a", 1),
        (2, ["n", "B"], 0, "Z", 500),
    ]
    assert read_output_files(target) == {
        "by zone.csv": ["Zone,Country,Z,a", "m,B,,1.0", "n,B,500.0,", "s,A,,4.0"],
        "plain.csv": [",Zone,Seats", "0,s,4", "1,n,"],
        "usual.csv": ["Zone,Country,Z,a", "s,A,,4.0", "m,B,,1.0", "n,B,500.0,"],
    }
    assert read_stored_rows(target, "_reports/refused_files") == [
        ("bad.csv", "bad_value"),
        ("bare.csv", "no_dimensions"),
        ("by city.csv", "missing_sort_column"),
    ]
    dropped_lines = [
        row[1:]
        for row in read_stored_rows(target, "_reports/dropped_lines")
        if row[0] == "usual.csv"
    ]
    assert dropped_lines == [(6, ",B,Q,1"), (7, "n,B,Q,"), (8, "cut")]
