from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from sparkbi.dashboards.expressions import (
    saved_query_expression_cases,
    saved_query_filter_expressions,
)
from sparkbi.dashboards.tiles import run_saved_queries
from sparkbi.functions.filter_expressions import (
    TERM_TYPE,
    FilterSyntaxError,
    to_comparable,
    parse_terms,
    matches_terms,
    parse_time_range,
)
from sparkbi.functions.json_text import json_literal
from sparkbi.sources.tables import read_table
from tests.rows import line, make_tile
from tests.support import NO_BROADCASTS, executed_plans, collect_sorted, spark_settings

# A Wednesday.
NOW = datetime(2022, 8, 31, 10, 30, 15)

WORDS = [None, "", "foo", "food", "a_b", "axb", "50%", "-x", "a,b", "c\\d"]
NUMBERS = [None, -1.0, 0.0, 5.0, 7.5, 10.0]


def get_matching_values(spark, values, data_type, expression):
    values_col = F.lit(values).cast(f"array<{data_type.simpleString()}>")
    terms_col = json_literal(
        parse_terms(data_type, expression, NOW), f"array<{TERM_TYPE}>"
    )
    empty_struct = json_literal({}, "text string, real double, whole bigint")
    matches_col = F.filter(
        values_col,
        lambda value: matches_terms(
            empty_struct.withField(*to_comparable(value, data_type)), terms_col
        ),
    )
    return spark.range(1).select(matches_col).first()[0]


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        ("foo%", ["foo", "food"]),
        ("%d", ["food", "c\\d"]),
        ("%_%", ["a_b"]),
        ("%\\%", ["c\\d"]),
        ("foo%, -food", ["foo"]),
        ("-%o%,-%b", [None, "", "50%", "-x", "c\\d"]),
        ("NULL", [None]),
        ("EMPTY , foo", [None, "", "foo"]),
        ("-EMPTY", WORDS[2:]),
        ("%^%,^-x,a^,b", ["50%", "-x", "a,b"]),
    ],
)
def test_string_filter_expressions(spark, expression, expected):
    assert get_matching_values(spark, WORDS, StringType(), expression) == expected


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        ("5, -1", [-1, 5]),
        ("NOT 5, 10", [None, -1, 0, 7.5]),
        (">0, <>5", [7.5, 10]),
        (">=5 AND <10", [5, 7.5]),
        ("<0 OR >5 and < 10", [-1, 7.5]),
        ("0 to 7.5", [0, 5, 7.5]),
        ("to 0, 10 to", [-1, 0, 10]),
        ("[0, 7.5), (7.5, inf)", [0, 5, 10]),
        ("(,0]", [-1, 0]),
        ("NULL", [None]),
        ("NOT NULL", NUMBERS[1:]),
    ],
)
def test_numeric_filter_expressions(spark, expression, expected):
    assert get_matching_values(spark, NUMBERS, DoubleType(), expression) == expected
    assert get_matching_values(spark, [None, -1, 0, 5, 10], LongType(), expression) == [
        n for n in expected if n != 7.5
    ]


def test_large_ids_compare_without_precision_loss(spark):
    assert get_matching_values(
        spark, [2**60, 2**60 + 1, 2**60 + 2], LongType(), str(2**60 + 1)
    ) == [2**60 + 1]


@pytest.mark.parametrize(
    ("term", "start", "end"),
    [
        ("today", "2022-08-31", "2022-09-01"),
        ("yesterday", "2022-08-30", "2022-08-31"),
        ("this week", "2022-08-29", "2022-09-05"),
        ("last quarter", "2022-04-01", "2022-07-01"),
        ("next year", "2023-01-01", "2024-01-01"),
        ("3 days", "2022-08-29", "2022-09-01"),
        ("last 2 hours", "2022-08-31 09:00", "2022-08-31 11:00"),
        ("9 months ago", "2021-11-01", "2021-12-01"),
        ("2 weeks from now", "2022-09-12", "2022-09-19"),
        ("3 days ago for 2 days", "2022-08-28", "2022-08-30"),
        ("today for 1 month", "2022-08-31", "2022-09-30"),
        ("2022/02", "2022-02-01", "2022-03-01"),
        ("2022-08-01 to yesterday", "2022-08-01", "2022-08-30"),
        ("before 2022-08-01 06:15", None, "2022-08-01 06:15"),
        ("after last month", "2022-07-01", None),
    ],
)
def test_parses_time_ranges(term, start, end):
    assert parse_time_range(term, NOW) == tuple(
        bound and datetime.fromisoformat(bound) for bound in (start, end)
    )


@pytest.mark.parametrize(
    ("data_type", "expression"),
    [
        (DoubleType(), "five"),
        (DoubleType(), "[1, 2"),
        (DoubleType(), "1,"),
        (TimestampNTZType(), "soon"),
        (TimestampNTZType(), "2022-13"),
        (TimestampNTZType(), "99999999 days ago"),
        (BooleanType(), "yes"),
    ],
)
def test_invalid_expressions_raise_filter_syntax_error(spark, data_type, expression):
    with pytest.raises(FilterSyntaxError):
        parse_terms(data_type, expression, NOW)


@pytest.mark.parametrize("beyond_limits", [False, True])
def test_tiles_combine_expression_and_list_filters(
    spark, tables, monkeypatch, beyond_limits
):
    if beyond_limits:
        monkeypatch.setattr("sparkbi.dashboards.expressions._MOST_BOUNDS", 1)
    tables.add(
        "settlement_lines",
        [
            line(
                1, "chain-1", country="A", amount=1.0, ordered_at=datetime(2022, 8, 30)
            ),
            line(
                2, "chain-2", country="A", amount=10.0, ordered_at=datetime(2022, 8, 1)
            ),
            line(
                3,
                "chain-2",
                country="B",
                amount=100.0,
                ordered_at=datetime(2022, 8, 31),
            ),
            line(4, None, country=None),
        ],
    )
    data_dir = tables.add(
        "dashboard_tiles",
        [
            make_tile(1, "t", partner_key="chain%", country="A, C"),
            make_tile(
                2,
                "t",
                partner_key="-chain-1",
                amount="[10, 100]",
                ordered_at="this week",
            ),
            make_tile(3, "t", ordered_at="NOT this month"),
            make_tile(4, "t", amount="many"),
            make_tile(5, "t", channel="web"),
            make_tile(6, "t", None, amount=""),
        ],
    )
    with spark_settings(spark, NO_BROADCASTS if beyond_limits else {}):
        tile_metrics = collect_sorted(
            saved_query_filter_expressions(spark, data_dir, str(NOW))
        )
    assert tile_metrics == [
        (1, "A", 2, 11.0, None),
        (2, "B", 1, 100.0, None),
        (3, None, 1, None, None),
        (4, None, None, None, "'many' is no number filter"),
        (5, None, None, None, "'channel' is no column"),
        (6, None, 4, 111.0, None),
    ]


def test_unfiltered_tiles_count_all_rows(spark, tables):
    tables.add(
        "settlement_lines",
        [line(1, country="A", amount=1.0), line(2, country="B", amount=2.0)],
    )
    data_dir = tables.add(
        "dashboard_tiles", [make_tile(1, "t"), make_tile(2, "t", None)]
    )
    assert collect_sorted(saved_query_filter_expressions(spark, data_dir)) == [
        (1, "A", 1, 1.0, None),
        (1, "B", 1, 2.0, None),
        (2, None, 2, 3.0, None),
    ]


def test_many_expressions_scan_settlement_lines_once(spark, tables):
    tables.add("settlement_lines", [line(n, amount=n / 10) for n in range(1000)])
    tiles = [
        (
            n,
            "t",
            None,
            [{"field": "amount", "allowed": f">{n / 10}, NOT {99 - n / 10:.1f}"}],
        )
        for n in range(500)
    ]
    with executed_plans(spark) as plans:
        counts = collect_sorted(
            saved_query_expression_cases(spark, tables.add("expression_tiles", tiles))
        )
    assert [row[:3] for row in counts] == [
        (n, None, 999 - n - (990 - n > n)) for n in range(500)
    ]
    # Expect one scan of settlement_lines and one of expression_tiles.
    assert sum(plan.count("Scan parquet") for plan in plans) == 2


def test_list_filter_results_match_tile_exports(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    tiles_df, lines_df = (
        read_table(spark, data_dir, name)
        for name in ("dashboard_tiles", "settlement_lines")
    )
    columns = ("tile_id", "dimension_value", "line_count")
    expected = collect_sorted(
        run_saved_queries(tiles_df.where("title IS NOT NULL"), lines_df, ["tile_id"]),
        *columns,
    )
    assert (
        collect_sorted(
            saved_query_filter_expressions(spark, data_dir).where("problem IS NULL"),
            *columns,
        )
        == expected
        != []
    )
