from pathlib import Path

import pytest

from sparkbi.compare.diffs import csv_two_way_diff, estimate_similarity
from sparkbi.compare.typed_load import csv_typed_load
from tests.rows import make_file_lines
from tests.support import (
    list_output_files,
    collect_sorted,
    read_stored_rows,
    write_folder,
)


def test_diff_files_preserve_duplicates_and_are_overwritten_on_rerun(
    spark, tmp_path, target
):
    def run_diff(rerun_content):
        files = {
            "fees_2022-08-07.csv": "h\nb\nold\na\nold",
            "20220809_040000-fees_2022-08-07.csv": rerun_content,
        }
        csv_two_way_diff(
            spark, "unused", target, files_dir=write_folder(tmp_path / "reports", files)
        )
        return {
            name: Path(target, name).read_text() for name in list_output_files(target)
        }

    assert run_diff('h\na\n"new\nb\nb\n\n') == {
        "diff_20220809_040000-fees.csv": "old\nold\n",
        "diff_fees.csv": '"new\n\n',
    }
    assert run_diff("h\nold\na\nb\n") == {
        "diff_20220809_040000-fees.csv": "",
        "diff_fees.csv": "",
    }


def test_typed_load_writes_valid_rows_and_quarantines_invalid_rows(
    spark, tables, target
):
    data_dir = tables.add(
        "file_lines",
        make_file_lines(
            "r.csv", "compare", "header", "1,2,,3.5,XVA,", "1,2.0,,,,", "short"
        ),
    )
    for _ in range(2):
        csv_typed_load(spark, data_dir, target)
    assert read_stored_rows(target, "report_lines") == [
        ("r.csv", 1, 1, 2, None, 3.5, "XVA", None)
    ]
    assert read_stored_rows(
        target, "_reports/rejected_lines", "error", "line_text"
    ) == [
        ("business_partner", "1,2.0,,,,"),
        ("shape", "short"),
    ]
    assert read_stored_rows(target, "_reports/load_counts", "loaded", "rejected") == [
        (1, 2)
    ]


def test_estimates_similarity_of_files_exceeding_sketch_size(spark):
    line_exprs = {
        "base": "id",
        "reordered": "(id * 7919) % 200000",
        "half": "id + 100000",
        "apart": "-id - 1",
        "few": "id % 2000",
    }
    stack_args = ", ".join(
        f"'{name}', string({expr})" for name, expr in line_exprs.items()
    )
    lines_df = spark.range(0, 200_000, numPartitions=5).selectExpr(
        f"stack({len(line_exprs)}, {stack_args}) AS (file_name, line_text)"
    )
    pairs_df = spark.createDataFrame(
        [("base", name) for name in list(line_exprs)[1:]],
        "original_file string, rerun_file string",
    )
    similarity = dict(
        collect_sorted(
            estimate_similarity(lines_df, pairs_df), "rerun_file", "similarity"
        )
    )
    assert similarity["reordered"] == 1
    assert similarity == pytest.approx(
        {"reordered": 1, "half": 1 / 3, "apart": 0, "few": 0.01}, abs=0.02
    )
