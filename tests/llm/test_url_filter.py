import pytest
from pyspark.sql import functions as F

from sparkbi.llm.url_filter import UrlRule, canonical_url, filter_urls
from tests.support import get_final_plan, collect_sorted, spark_settings

RULES = [
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.net", "/en/"),
]


def make_pages(spark, urls):
    df = spark.createDataFrame(
        list(enumerate(urls)), "page_id bigint, url string"
    ).coalesce(2)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in ("host", "rule", "block", "canonical", "listed")
        }
    )


def test_canonical_urls(spark):
    cases = {
        "HTTPS://user@WWW.Example.COM:443/A/b//?z=1&utm_source=x&a=2#top": "example.com/A/b?a=2&z=1",
        "http://example.com.:80?gclid=1": "example.com",
        "http://example.com:8080/?next=http://a/": "example.com:8080?next=http://a/",
        "example.com/a": None,
        "file:///a": None,
        None: None,
    }
    actual = (
        make_pages(spark, cases).select("url", canonical_url(F.col("url"))).collect()
    )
    assert dict(actual) == cases


def test_applies_longest_matching_rule_with_blocklist_fallback(spark):
    cases = {
        "http://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://myexample.net/en/1": ("myexample.net", "/en/1", "net/", "block"),
        "http://example.net?/": ("example.net", "", None, "allow"),
        "http://É.internet/a\nb": ("É.internet", "/a\nb", None, "allow"),
        "https://www.example.com/bad/#x": ("www.example.com", "/bad/", None, "block"),
        "https://example.com/"
        + "a" * 100_000: ("example.com", "/" + "a" * 100_000, None, "allow"),
        "example.com/bad": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist_df = make_pages(
        spark,
        [
            "http://example.com/bad",
            "ftp://example.com/bad",
            "http://a.example.net/en/1?x",
            None,
            "",
        ],
    )
    result_df = filter_urls(make_pages(spark, cases), blocklist_df, RULES)
    assert [
        row[1:]
        for row in collect_sorted(
            result_df, "page_id", "host", "path", "rule", "verdict"
        )
    ] == list(cases.values())


@pytest.mark.parametrize(
    ("broadcast_bytes", "false_hits"), [(2**25, range(40)), (1024, range(500, 3001))]
)
def test_exact_join_eliminates_false_positives(spark, broadcast_bytes, false_hits):
    urls = [f"http://example.com/{n}" for n in range(4000)] + [
        "http://example.com/0"
    ] * 2000
    with spark_settings(spark, {"spark.sparkbi.broadcastBytes": broadcast_bytes}):
        result_df = filter_urls(make_pages(spark, urls), make_pages(spark, urls[:1000]))
        rows = collect_sorted(result_df, "page_id", "verdict", "possible_hit")
    assert [verdict for _, verdict, _ in rows] == ["block"] * 1000 + [
        "allow"
    ] * 3000 + ["block"] * 2000
    assert sum(hit for _, verdict, hit in rows if verdict == "allow") in false_hits
    assert "ShuffledHashJoin" in get_final_plan(result_df)


def test_empty_tables_and_duplicate_rows_with_null_ids(spark):
    duplicates_df = make_pages(spark, ["http://a/"] * 2).withColumn(
        "page_id", F.lit(None).cast("bigint")
    )
    assert (
        collect_sorted(
            filter_urls(duplicates_df, make_pages(spark, [])), "page_id", "verdict"
        )
        == [(None, "allow")] * 2
    )
    assert filter_urls(make_pages(spark, []), duplicates_df).collect() == []
