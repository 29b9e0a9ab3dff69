"""Test column functions against Python's standard library using generated strings."""

import csv
import io
import json
import posixpath
import re
from datetime import date, timedelta
from itertools import product
from urllib.parse import quote_plus

import pyarrow as pa
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkbi.functions import dates, filter_maps, paths, text
from sparkbi.functions.csv_text import (
    array_to_csv,
    parse_csv_fields,
    csv_header,
    struct_to_csv,
)
from sparkbi.functions.json_text import extract_json_fields, to_json_record, json_string

# Each example is an entire column, which keeps the number of Spark jobs small.
property_test_settings = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def texts(alphabet=st.characters(codec="utf-8"), max_size=8):
    return st.lists(
        st.text(alphabet, max_size=max_size), min_size=150, max_size=200, unique=True
    )


def evaluate(spark, expression, values):
    return [
        row[0]
        for row in spark.createDataFrame(pa.table({"value": values}))
        .select(expression)
        .collect()
    ]


def parse_record(line):
    return next(csv.reader(io.StringIO(line, newline=""), strict=True))


@property_test_settings
@given(values=texts(',"\r\n \t\\#aé😀\0'))
def test_csv_records_round_trip(spark, values):
    rows = [[value, "x", value] for value in values]
    struct_lines = evaluate(
        spark,
        struct_to_csv(F.struct(F.col("value"), F.lit("x"), F.col("value"))),
        values,
    )
    for lines in (
        struct_lines,
        evaluate(spark, array_to_csv("value"), rows),
        [csv_header(names) for names in rows],
    ):
        assert [parse_record(line) for line in lines] == rows
        assert evaluate(spark, parse_csv_fields(F.col("value")), lines) == rows


def test_csv_distinguishes_null_from_empty_string(spark):
    assert evaluate(
        spark, struct_to_csv(F.struct(F.col("value"), F.col("value"))), [None, ""]
    ) == [",", '"",""']
    assert evaluate(spark, struct_to_csv(F.struct(F.col("value"))), [None, ""]) == [
        '""',
        '""',
    ]
    assert evaluate(spark, array_to_csv("value"), [[None, ""]]) == [',""']
    assert evaluate(
        spark, array_to_csv("value", quote_empty=False), [[None, ""], [""]]
    ) == [",", '""']


def test_malformed_csv_records_parse_to_null(spark):
    assert (
        evaluate(
            spark,
            parse_csv_fields(F.col("value")),
            ['"open', 'a"b', '"a"b', '"a" ,b', "a\rb"],
        )
        == [None] * 5
    )


def test_parses_long_csv_records_without_truncation(spark):
    line = ",".join(['"' + 'a"",' * 200_000 + '"', *["b"] * 50_000])
    assert evaluate(spark, parse_csv_fields(F.col("value")), [line]) == [
        ['a",' * 200_000, *["b"] * 50_000]
    ]


@property_test_settings
@given(values=texts())
def test_json_records_round_trip(spark, values):
    schema = spark.createDataFrame([], "value string").schema
    records = evaluate(spark, to_json_record(schema), values)
    assert [json.loads(record)["value"] for record in records] == values
    assert (
        evaluate(
            spark,
            json_string(extract_json_fields(F.col("value"), ["value"])["value"]),
            records,
        )
        == values
    )


def test_json_extraction_matches_strict_parser(spark):
    # These synthetic bodies are deliberately truncated, concatenated and extended.
    valid_bodies = [
        '{"status":"FINALIZED"}',
        ' {"errors": [1, {"a": "]"}], "status": "R\\u00e9"} ',
        '{"status": "x", "n": 0}',
    ]
    suffixes = [
        ",",
        "]",
        "}",
        " ",
        "1",
        '"',
        ',"error":"cut"',
        ',"document":',
        ',"errors":[1',
        ',"complete":true',
        *valid_bodies,
    ]
    bodies = [
        body[:offset] + rest
        for body in valid_bodies
        for offset in range(len(body))
        for rest in ("", body[offset + 1 :])
    ]
    bodies += [
        body + "".join(suffix)
        for body in valid_bodies
        for size in range(4)
        for suffix in product(suffixes, repeat=size)
    ]

    def parse_status_strictly(body):
        try:
            return json.loads(body).get("status")
        except ValueError:
            return None

    statuses = evaluate(
        spark,
        json_string(extract_json_fields(F.col("value"), ["status"])["status"]),
        bodies,
    )
    assert {
        body: status
        for body, status in zip(bodies, statuses)
        if status != parse_status_strictly(body)
    } == {}


def test_json_records_preserve_nulls_and_use_epoch_milliseconds(spark):
    df = spark.sql(
        "SELECT DATE'2022-09-19' `a.b`, TIMESTAMP'2022-09-19 00:00:00.0019Z' b, "
        "TIMESTAMP_NTZ'1969-12-31 23:59:59.9999' c, string(NULL) d"
    )
    assert (
        df.select(to_json_record(df.schema)).first()[0]
        == '{"a.b":1663545600000,"b":1663545600001,"c":-1,"d":null}'
    )


@property_test_settings
@given(values=texts("\\tnrT\t\n\r "))
def test_removes_escaped_and_literal_line_breaks_in_one_pass_each(spark, values):
    expected = [
        re.sub("[\t\n\r]", "", re.sub(r"\\[tnr]", "", value)) for value in values
    ]
    assert evaluate(spark, text.remove_line_breaks(F.col("value")), values) == expected


@property_test_settings
@given(values=texts("~*%7E+ /&=_.-é😀\n"))
def test_form_encode_matches_quote_plus(spark, values):
    assert evaluate(spark, text.form_encode(F.col("value")), values) == [
        quote_plus(value) for value in values
    ]


@property_test_settings
@given(values=texts("/.a😀\n"))
def test_object_names_split_like_paths(spark, values):
    path = F.col("value")
    parts = F.array(
        paths.parent_folder(path),
        paths.base_name(path),
        paths.extension(paths.base_name(path)),
    )
    expected = [
        [*value.rpartition("/")[::2], posixpath.splitext(value)[1]] for value in values
    ]
    assert evaluate(spark, parts, values) == expected


def test_slug(spark):
    assert evaluate(
        spark, text.slug(F.col("value")), ["Owner's Daily/Weekly (by Zone) É"]
    ) == ["owners_daily_and_weekly_by_zone_é"]


def test_week_suffix_is_previous_sunday(spark):
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(8)]
    assert evaluate(spark, dates.week_suffix(F.col("value")), days) == [
        date(2023, 12, 31)
    ] * 7 + [date(2024, 1, 7)]


def test_local_timestamp_format_truncates_fractional_seconds(spark):
    local_timestamp = dates.format_timestamp(
        dates.shift_timestamp(
            F.expr("TIMESTAMP_NTZ'2022-01-01 01:00:00.999999'"), timedelta(hours=-3)
        )
    )
    assert evaluate(spark, local_timestamp, [0]) == ["2021-12-31 22:00:00"]


def test_overrides_only_update_existing_filters(spark):
    overrides = filter_maps.parse_filter_map(
        F.lit("{'zone': 'first', 'city': 'x', 'zone': 'south', 'none': {}}")
    )
    saved_filters = filter_maps.parse_filter_map(F.col("value"))
    assert evaluate(spark, filter_maps.build_query_string(overrides), [""]) == [
        "zone=south&city=x"
    ]
    query_string = filter_maps.build_query_string(
        filter_maps.override_filters(saved_filters, overrides)
    )
    assert evaluate(
        spark, query_string, ['{"week": "1", "zone": "north"}', "{}", "{"]
    ) == ["week=1&zone=south", "", None]
