import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from sparkbi.llm.arrays import mix_bits
from sparkbi.llm.components import connected_components, replace_with_roots
from sparkbi.llm.key_counts import BLOCK_BYTES, FAN_OUT
from sparkbi.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from sparkbi.llm.reports import near_duplicate_report
from sparkbi.llm.weighted_minhash import WeightedSampler
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, random_text
from tests.support import NO_BROADCASTS, collect_sorted, spark_settings


def brute_force_clusters(rows, threshold=0.8):
    """Compare all pairs of texts and return (document ID, cluster ID, cluster size) for each row."""
    shingle_counts = {}
    for _, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        shingle_counts[text or ""] = Counter(
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        )
    doc_freq = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        shingle: 1 + math.log((1 + len(shingle_counts)) / (1 + count))
        for shingle, count in doc_freq.items()
    }
    weightings = defaultdict(list)
    for text, counts in shingle_counts.items():
        sorted_idfs = sorted(idf[shingle] for shingle in counts.elements())
        idf_quantile = next(
            (
                value
                for n, value in enumerate(sorted_idfs, 1)
                if n / len(sorted_idfs) >= threshold
            ),
            0,
        )
        for idf_cap in (math.inf, idf_quantile):
            weights = {
                shingle: count * min(idf[shingle], idf_cap)
                for shingle, count in counts.items()
            }
            weightings[text].append((weights, sum(weights.values())))
    shared = {
        text: {shingle for shingle in counts if doc_freq[shingle] > 1}
        for text, counts in shingle_counts.items()
    }
    clusters = {text: frozenset([text]) for text in shingle_counts}
    for a, b in combinations(shingle_counts, 2):
        for (weights, total), (other_weights, other_total) in product(
            weightings[a], weightings[b]
        ):
            intersection = sum(
                min(weights[shingle], other_weights[shingle])
                for shingle in shared[a] & shared[b]
            )
            if (
                intersection
                and round(intersection / (total + other_total - intersection), 9)
                >= threshold
            ):
                clusters.update(
                    dict.fromkeys(clusters[a] | clusters[b], clusters[a] | clusters[b])
                )
    members = defaultdict(list)
    for doc_id, text in rows:
        members[clusters[text or ""]].append(doc_id)
    return sort_rows(
        (doc_id, min(set(ids) - {None}, default=None), len(ids))
        for ids in members.values()
        for doc_id in ids
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng.random(), 1)
    return " ".join(words)


def make_near_duplicate_rows():
    """Build rows with variants of one text (a third of the rows), two similar groups and sliding-window excerpts."""
    hot_text = random_text("hot", 150)
    story_words = random_text("story", 700).split()
    similar_texts = [
        f"{random_text('common', 300)} {random_text(group, 25)}" for group in "ab"
    ]
    texts = [apply_random_edits(hot_text, n, n % 4) for n in range(60)] + [
        apply_random_edits(similar_texts[n % 2], n, n % 3) for n in range(90)
    ]
    texts += [" ".join(story_words[start : start + 200]) for start in range(0, 450, 15)]
    texts += [
        "Too short!",
        "too, SHORT",
        "too short too",
        "?!",
        "?!",
        "!?",
        "echo " * 100,
        "echo " * 90,
        "echo " * 30,
    ]
    random.Random(0).shuffle(texts)
    return [
        *EDGE_CASE_ROWS,
        (None, hot_text),
        *enumerate(texts, 10),
        *enumerate(texts[:9], 10),
    ]


def test_minhash_collision_rate_approximates_weighted_jaccard():
    shingles = mix_bits(np.arange(1, 701, dtype=np.uint64))
    rng = np.random.default_rng(0)
    sampler = WeightedSampler(3000)
    weights = rng.gamma(1, 4, 700).astype(np.float32)
    for other_weights in (
        weights * 2,
        weights * rng.uniform(0.7, 1.3, 700).astype(np.float32),
        weights[::-1],
    ):
        collision_rate = np.mean(
            sampler.sample(shingles, weights)
            == sampler.sample(shingles[50:], other_weights[50:])
        )
        intersection = np.minimum(weights, other_weights)[50:].sum()
        assert collision_rate == pytest.approx(
            intersection / (weights.sum() + other_weights[50:].sum() - intersection),
            abs=0.03,
        )


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = spark.range(200).selectExpr(
        "id AS a", "if(id < 99, id + 1, if(id = 99, 99, 150)) AS b"
    )
    nodes = spark.range(201).selectExpr("id", "id AS component")
    members = defaultdict(list)
    for node, component in collect_sorted(
        replace_with_roots(nodes, "component", connected_components(edges))
    ):
        members[component].append(node)
    assert list(members.values()) == [list(range(100)), list(range(100, 200)), [200]]


@pytest.mark.parametrize(
    ("similarity", "settings"),
    [
        (SimilarityConfig(), {}),
        (
            SimilarityConfig(5, 0.9, 6, 1),
            {**NO_BROADCASTS, BLOCK_BYTES.key: 30_000, FAN_OUT.key: 3},
        ),
    ],
    ids=["default", "crowded buckets and several hops"],
)
def test_clusters_match_brute_force(spark, similarity, settings):
    with spark_settings(spark, settings):
        actual = collect_sorted(
            cluster_near_duplicates(
                documents(spark, make_near_duplicate_rows()), similarity
            )
        )
    assert actual == brute_force_clusters(
        make_near_duplicate_rows(), similarity.threshold
    )


def test_large_cluster_includes_all_near_duplicates(spark):
    """After four edits, similarity to the original is at least 0.81. Half of the copies share edits with others."""
    words = random_text("original", 200).split()

    def make_edited_copy(seed, replacement):
        positions = random.Random(seed).sample(range(len(words)), 4)
        return " ".join(
            replacement if position in positions else word
            for position, word in enumerate(words)
        )

    near_duplicates = [
        " ".join(words),
        *(make_edited_copy(n, "the" if n % 2 else f"typo{n}") for n in range(400)),
    ]
    non_duplicates = [
        f"{' '.join(words[:150])} {random_text(n, 50)}" for n in range(20)
    ]
    actual = collect_sorted(
        cluster_near_duplicates(
            documents(spark, enumerate(near_duplicates + non_duplicates))
        )
    )
    assert actual == [(n, 0, 401) for n in range(401)] + [
        (n, n, 1) for n in range(401, 421)
    ]


def test_rare_content_outweighs_common_boilerplate(spark):
    """Cluster an article with and without a footer, and notes just under and just over 20% of their document."""
    footer = random_text("footer", 84)
    article = random_text("article", 160)
    note = random_text("note", 19)
    texts = [
        article,
        f"{article} {footer}",
        f"{footer} {note}",
        f"{footer} {note} two more",
    ]
    texts += [f"{random_text(n, 40)} {footer}" for n in range(200)]
    actual = collect_sorted(cluster_near_duplicates(documents(spark, enumerate(texts))))
    assert actual == [(0, 0, 2), (1, 0, 2), (2, 2, 2), (3, 2, 2)] + [
        (n, n, 1) for n in range(4, 204)
    ]


def test_keeps_exactly_one_row_per_cluster(spark):
    text = random_text("text", 300)
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (20, text),
            (11, apply_random_edits(text, 0, 1)),
            (None, text),
            (None, random_text("no id", 30)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == sort_rows(
        {*EDGE_CASE_ROWS, (11, apply_random_edits(text, 0, 1))} - {(2, "")}
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_corpus(spark, corpus_dir, corpus):
    expected = brute_force_clusters(
        [(doc_id, row["text"]) for doc_id, row in corpus.items()]
    )
    assert collect_sorted(near_duplicate_report(spark, corpus_dir)) == expected
