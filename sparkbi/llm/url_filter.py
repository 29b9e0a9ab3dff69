"""URL filtering with host rules and an arbitrarily large blocklist.

The blocklist is indexed in a blocked Bloom filter (Putze et al., 2007): a URL sets one bit in each word of a single
block, so a probe is one lookup. Most pages miss the filter and are never shuffled. Possible hits go through an exact
hash join with the blocklist, which eliminates false positives.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbi.operators.joins import join_salted
from sparkbi.settings import BROADCAST_BYTES
from sparkbi.workspace import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

_WORD_INDICES = range(8)
_BLOCK_ROW_BYTES = 128
_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w+|fbclid|gclid|msclkid)(=|$)"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict}"
            )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing slashes, fragment and tracking parameters, and
    sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.regexp_replace(
        F.array_join(F.sort_array(parameters), "&"), r"(?s)^(?=.)", "?"
    )
    return F.concat(
        F.nullif(host, F.lit("")), F.rtrim(url_path(url), F.lit("/")), query
    )


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: float = 16,
) -> DataFrame:
    """Classify each page's ``url`` as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``possible_hit`` (the Bloom filter result) and
    ``listed`` (whether the canonical URL matches that of a ``url`` in ``blocklist``).

    The longest matching rule takes precedence, with ties broken by input order. If no rule matches, a page is blocked
    when it is ``listed``. The Bloom filter is capped at ``spark.sparkbi.broadcastBytes``; a larger blocklist only
    sends more pages to the exact join.

    A URL that is null or lacks ``://`` has an empty host and path, is allowed, and has no effect in the blocklist.
    Each row of ``pages`` produces exactly one output row, even with duplicates or null IDs in either input. Other
    columns are ignored.
    """
    url = F.col("url")
    blocked_urls = blocklist.select(canonical_url(url).alias("canonical")).distinct()
    blocked_urls, metrics = materialize_with_metrics(
        blocked_urls, count=F.count("canonical")
    )
    blocked_urls = blocked_urls.dropna()
    target_blocks = int(metrics["count"] * bits_per_url) // (64 * len(_WORD_INDICES))
    num_blocks = 1 + min(
        target_blocks, BROADCAST_BYTES.of(pages.sparkSession) // _BLOCK_ROW_BYTES
    )

    url_parts = (
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        canonical_url(url).alias("canonical"),
    )
    probed_df = _probe_bloom_filter(
        pages.select("page_id", *url_parts),
        _build_bloom_filter(blocked_urls, num_blocks),
        num_blocks,
    )
    lookup_df = blocked_urls.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    verified_df = join_salted(
        probed_df.where("possible_hit"), lookup_df, ["canonical"], "left"
    )
    combined_df = verified_df.unionByName(
        probed_df.where("NOT possible_hit"), allowMissingColumns=True
    )
    return combined_df.withColumn("rule", _match_longest_rule(rules)).select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce(
            "rule.verdict", F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
        ).alias("verdict"),
        "possible_hit",
        F.col("listed").isNotNull().alias("listed"),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def _with_bloom_position(urls: DataFrame, num_blocks: int) -> DataFrame:
    """Add each URL's ``block`` index and ``bits`` hash, whose 6-bit fields give the bit position in each word."""
    block = F.pmod(F.xxhash64("canonical"), F.lit(num_blocks))
    return urls.withColumns(
        {"block": block, "bits": F.xxhash64("canonical", F.lit("bits"))}
    )


def _bit_mask(word: int) -> Column:
    return F.expr(f"shiftleft(1L, int(shiftright(bits, {6 * word}) & 63))")


def _build_bloom_filter(urls: DataFrame, num_blocks: int) -> DataFrame:
    words = (F.bit_or(_bit_mask(word)).alias(f"word{word}") for word in _WORD_INDICES)
    return materialize(
        _with_bloom_position(urls, num_blocks).groupBy("block").agg(*words)
    )


def _probe_bloom_filter(
    urls: DataFrame, bloom_filter: DataFrame, num_blocks: int
) -> DataFrame:
    all_bits_set = reduce(
        Column.__and__,
        (
            F.col(f"word{word}").bitwiseAND(_bit_mask(word)) != 0
            for word in _WORD_INDICES
        ),
    )
    joined_df = _with_bloom_position(urls, num_blocks).join(
        F.broadcast(bloom_filter), "block", "left"
    )
    return joined_df.select(
        *urls.columns, F.coalesce(all_bits_set, F.lit(False)).alias("possible_hit")
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = (
        F.when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
