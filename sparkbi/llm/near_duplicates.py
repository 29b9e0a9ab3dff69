"""Near-duplicate clustering by weighted Jaccard similarity over TF-IDF weighted word shingles.

1. Deduplicate identical texts, then compute each shingle's exact document frequency over the distinct texts.
2. Compute a weighted MinHash signature for each text and hash each band to an LSH bucket.
3. Compare every bucket member with a single pivot and add an edge if their exact similarity meets the threshold.
   Clusters are the connected components, so a bucket of duplicates costs one comparison per member.
4. Resolve texts that still share a bucket with another cluster exactly, without an all-pairs comparison: two similar
   texts must share one of their rarest shingles (prefix filtering: Xiao et al., 2008).

Near duplicates lower the IDF of the content they share, so in a large cluster a few edits would outweigh that content.
Each text therefore also has an IDF-capped variant: its rarest shingles, as many as the threshold allows to differ, are
capped at the highest IDF among the rest. An edit is then weighted like the surrounding text, regardless of cluster and
corpus size. Two texts are near duplicates if any variant of one matches any variant of the other.

A text's ``own`` weight is the total weight of the shingles unique to it. It adds to the union but never to the
intersection, which prunes most texts and most pairs before they are MinHashed or compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sparkbi.llm.components import connected_components, replace_with_roots
from sparkbi.llm.key_counts import CountedSlices, map_with_counts
from sparkbi.llm.scratch import Scratch
from sparkbi.llm.texts import select_id_and_text, pack_row
from sparkbi.llm.weighted_minhash import (
    WeightedSampler,
    intersection_weight,
    hash_word_shingles,
)
from sparkbi.operators.joins import Lookup, join_lookup, join_salted

_VECTOR_FIELDS = {
    "digest": pa.binary(),
    "excess": pa.float64(),
    "own": pa.float64(),
    "shared": pa.float64(),
    "shingles": pa.binary(),
    "weights": pa.binary(),
    "buckets": pa.list_(pa.int64()),
    "rarest": pa.list_(pa.int64()),
    "rarer_weight": pa.list_(pa.float64()),
}
_EXTRA_PIVOTS_PER_ITERATION = 32
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings. With the defaults, a pair at the threshold shares a bucket 99.99% of the time."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    samples_per_band: int = 5

    def reached(
        self, intersection: Column | np.ndarray, union: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether the ratio of intersection weight to union weight meets the threshold."""
        return intersection >= (self.threshold - _ROUNDING_TOLERANCE) * union

    def enough_of(self, num_shingles: int) -> int:
        """Return the minimum number of matching shingles, out of ``num_shingles``, that meets the threshold."""
        return math.ceil((self.threshold - _ROUNDING_TOLERANCE) * num_shingles)


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` with its cluster's minimum id (``class_id``) and row count (``class_size``).

    Matching ignores case and punctuation. Null is treated as empty text, and a text with no words matches only exact
    duplicates. Duplicate rows and rows with a null id are processed normally; a cluster with only null ids has a null
    ``class_id``. Other columns are ignored.
    """
    df = _with_digest(select_id_and_text(docs))
    return join_lookup(
        df.drop("text"), _find_clusters(df, similarity), ["digest"], "left"
    ).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the minimum id in each cluster, with all its columns. Ties are broken arbitrarily."""
    df = _with_digest(select_id_and_text(docs, pack_row()))
    clusters = _find_clusters(df.drop("row"), similarity)
    df = df.drop("text")
    canonical_keys = clusters.where("is_first").select(
        "digest", F.col("class_id").alias("doc_id")
    )
    canonical_df = join_lookup(
        df, canonical_keys, ["digest", "doc_id"], "semi"
    ).dropDuplicates(["digest"])
    return (
        join_lookup(df, clusters.select("digest"), ["digest"], "anti")
        .unionByName(canonical_df)
        .select("row.*")
    )


def _with_digest(df: DataFrame) -> DataFrame:
    return df.withColumn("digest", F.substring(F.unhex(F.sha2("text", 256)), 1, 16))


def _find_clusters(df: DataFrame, similarity: SimilarityConfig) -> Lookup:
    """Map each ``digest`` in a multi-row cluster to that cluster. ``is_first`` marks the canonical text."""
    with Scratch(df.sparkSession, "near-duplicates") as scratch:
        aggregations = F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        texts = scratch.store(
            df.groupBy("digest", F.octet_length("text").alias("size")).agg(
                *aggregations
            )
        )
        num_texts, total_bytes = texts.agg(F.count("*"), F.sum("size")).first()
        exact_duplicates = Lookup.of(
            texts.where("copies > 1").select("digest", "first_id")
        )
        distinct = join_lookup(df, exact_duplicates, ["digest"], "left").where(
            "first_id IS NULL OR doc_id = first_id"
        )
        vectors = _build_weighted_vectors(
            distinct.select("digest", F.lower("text").alias("text")),
            num_texts,
            total_bytes or 0,
            similarity,
        )
        vectors = scratch.store(
            vectors.withColumn("node", F.monotonically_increasing_id())
        )

        cluster_key = F.coalesce(F.col("component").cast("string"), F.hex("digest"))
        members = scratch.store(
            texts.join(_find_components(vectors, similarity, scratch), "digest", "left")
            .where("copies > 1 OR component IS NOT NULL")
            .select("digest", "first_id", "copies", cluster_key.alias("group"))
        )
        canonical = F.min(F.struct(F.isnull("first_id"), "first_id", "digest")).alias(
            "first"
        )
        clusters = (
            members.groupBy("group")
            .agg(canonical, F.sum("copies").alias("class_size"))
            .where("class_size > 1")
        )
        return Lookup.of(
            join_lookup(members, Lookup.of(clusters), ["group"]).selectExpr(
                "digest",
                "first.first_id AS class_id",
                "class_size",
                "digest = first.digest AS is_first",
            )
        )


def _build_weighted_vectors(
    texts: DataFrame, num_texts: int, total_bytes: int, similarity: SimilarityConfig
) -> DataFrame:
    """Build a vector for each text variant whose ``own`` weight is low enough to allow a near duplicate.

    ``excess`` is the fraction of the text's weight removed by IDF capping.
    """
    sampler = WeightedSampler(similarity.bands * similarity.samples_per_band)

    def build_vector(
        own_weight: float, shared_keys: np.ndarray, idf: np.ndarray, variant: np.ndarray
    ) -> dict:
        shingles, first_indices, term_freq = np.unique(
            shared_keys, return_index=True, return_counts=True
        )
        weights = variant[first_indices] * term_freq.astype(np.float32)
        # Sort by uncapped IDF: prefix filtering needs a global ordering, and capped weights vary between texts.
        rarity_order = np.argsort(-idf[first_indices], kind="stable")
        cumulative_weight = np.cumsum(np.append(0.0, weights[rarity_order]))
        shared_weight = cumulative_weight[-1]
        # The rarest shingle shared with any near duplicate must fall within this prefix.
        prefix_len = np.count_nonzero(
            similarity.reached(
                shared_weight - cumulative_weight[:-1], own_weight + shared_weight
            )
        )
        return {
            "own": own_weight,
            "shared": shared_weight,
            "shingles": shingles.tobytes(),
            "weights": weights.tobytes(),
            "buckets": sampler.sample(shingles, weights)
            .reshape(similarity.bands, -1)
            .sum(axis=1)
            .view(np.int64),
            "rarest": shingles[rarity_order[:prefix_len]].view(np.int64),
            "rarer_weight": cumulative_weight[:prefix_len],
        }

    def iter_variants(
        keys: np.ndarray, idf: np.ndarray, is_shared: np.ndarray
    ) -> Iterator[dict]:
        capped_idf = np.minimum(idf, np.sort(idf)[similarity.enough_of(len(idf)) - 1])
        excess = 1 - capped_idf.sum(dtype=np.float64) / idf.sum(dtype=np.float64)
        # If capping lowers only own weight, skip the uncapped variant: it cannot produce any additional matches.
        for variant in (
            [capped_idf, idf] if (capped_idf < idf)[is_shared].any() else [capped_idf]
        ):
            own_weight = variant[~is_shared].sum(dtype=np.float64)
            total_weight = variant.sum(dtype=np.float64)
            if similarity.reached(total_weight - own_weight, total_weight):
                yield {
                    "excess": excess,
                    **build_vector(
                        own_weight, keys[is_shared], idf[is_shared], variant[is_shared]
                    ),
                }

    def vectorize(counted_slices: CountedSlices) -> pa.Table:
        # Key by digest, because rows with the same id and text have not been deduplicated yet.
        vectors = {}
        for batch, (keys, text_indices, _), doc_freq in counted_slices:
            idf, is_shared = (1 + np.log((1 + num_texts) / (1 + doc_freq))).astype(
                np.float32
            ), doc_freq > 1
            offsets = text_indices.searchsorted(np.arange(len(batch) + 1))
            num_shared = np.bincount(text_indices, is_shared, len(batch))
            # Unique shingles have the highest IDF, so too few shared shingles implies too little shared weight.
            for i in np.flatnonzero(
                similarity.reached(num_shared, np.diff(offsets)) & (num_shared > 0)
            ):
                digest, span = batch.rows["digest"][i].as_py(), slice(
                    offsets[i], offsets[i + 1]
                )
                vectors[digest] = [
                    {"digest": digest, **variant}
                    for variant in iter_variants(keys[span], idf[span], is_shared[span])
                ]
        return pa.Table.from_pylist(
            list(chain.from_iterable(vectors.values())), pa.schema(_VECTOR_FIELDS)
        )

    shingle_size = similarity.shingle_words
    schema = from_arrow_schema(pa.schema(_VECTOR_FIELDS)).toDDL()
    return map_with_counts(
        texts,
        "digest",
        total_bytes,
        lambda batch: hash_word_shingles(batch, shingle_size),
        vectorize,
        schema,
    )


def _find_components(
    vectors: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return the connected ``component`` of each ``digest`` in the similarity graph."""

    def compare_with_pivots(
        assignments: DataFrame, members: DataFrame, max_pivots: int
    ) -> tuple[DataFrame, DataFrame]:
        """Compare up to ``max_pivots`` pivots per bucket with its other components, then drop them from the bucket."""
        # The text with the lowest excess weight is most likely the original that the others were derived from.
        rank = F.row_number().over(
            Window.partitionBy("bucket").orderBy("excess", "node")
        )
        pivots = (
            members.where("component != largest")
            .withColumn("place", rank)
            .where(F.col("place") <= max_pivots)
        )
        pivots = Lookup.of(
            pivots.selectExpr("bucket", "struct(node, component, own, shared) AS pivot")
        )
        max_intersection = F.least("shared", "pivot.shared")
        min_union = F.expr("greatest(shared, pivot.shared) + own + pivot.own")
        pairs = join_lookup(members, pivots, ["bucket"]).where(
            (F.col("component") != F.col("pivot.component"))
            & similarity.reached(max_intersection, min_union)
        )
        pairs = pairs.selectExpr(
            "node", "pivot.node AS pivot", "component AS a", "pivot.component AS b"
        ).distinct()
        roots = connected_components(
            scratch.store(
                _verify_candidate_pairs(Lookup.of(pairs), vectors, similarity)
            )
        )
        remaining = join_lookup(
            members, pivots.select("bucket", "pivot.node"), ["bucket", "node"], "anti"
        )
        remaining = _find_unresolved_members(
            replace_with_roots(remaining.drop("largest"), "component", roots),
            similarity,
        )
        return replace_with_roots(assignments, "component", roots), scratch.store(
            remaining
        )

    # All variants of a text start in the same component.
    variants = vectors.withColumn(
        "component", F.min("node").over(Window.partitionBy("digest"))
    )
    lsh_members = variants.selectExpr(
        "node", "excess", "own", "shared", "component", "explode(buckets) AS bucket"
    )
    assignments = variants.select("digest", "component").distinct()
    assignments, members = compare_with_pivots(
        assignments, scratch.store(_find_unresolved_members(lsh_members, similarity)), 1
    )

    # Prefix filtering: bucket by rare shingle. If it is the rarest one a pair shares, all rarer ones count as own weight.
    prefix_members = (
        vectors.join(members.select("node", "component").distinct(), "node")
        .selectExpr("*", "inline(arrays_zip(rarest, rarer_weight)) AS (bucket, rarer)")
        .selectExpr(
            "node",
            "excess",
            "component",
            "bucket",
            "own + rarer AS own",
            "shared - rarer AS shared",
        )
    )
    members, max_pivots = (
        scratch.store(_find_unresolved_members(prefix_members, similarity)),
        _EXTRA_PIVOTS_PER_ITERATION,
    )
    while not members.isEmpty():
        assignments, members = compare_with_pivots(assignments, members, max_pivots)
        max_pivots *= _EXTRA_PIVOTS_PER_ITERATION
    return assignments


def _find_unresolved_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return members that could still merge with another component in their bucket, plus its ``largest`` component.

    Prunes using two upper bounds on the similarity of texts a and b:
    ``1 / (1 + own_a / shared_a + own_b / shared_b)`` and ``shared_a / (own_a + own_b + shared_b)``.
    """
    own_ratio = F.col("own") / F.col("shared")
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("size"),
        F.min(own_ratio).alias("least"),
        F.expr("min(own + shared) AS lightest"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.count("*").alias("components"),
        F.max_by(
            "component", F.col("size") + F.col("least") / (1 + F.col("least"))
        ).alias("largest"),
        F.min("least").alias("least"),
        F.min("lightest").alias("lightest"),
    )
    return (
        join_lookup(
            members,
            Lookup.of(bucket_stats.where("components > 1").drop("components")),
            ["bucket"],
        )
        .where(similarity.reached(F.lit(1), 1 + own_ratio + F.col("least")))
        .where(similarity.reached(F.col("shared"), F.col("own") + F.col("lightest")))
        .drop("least", "lightest")
    )


def _verify_candidate_pairs(
    pairs: Lookup, vectors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return component edges (``a``, ``b``) for the (``node``, ``pivot``) pairs that meet the similarity threshold."""

    def compute_intersections(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            set_pairs = zip(
                batch["shingles"],
                batch["weights"],
                batch["pivot_shingles"],
                batch["pivot_weights"],
            )
            dtypes = [np.uint64, np.float32] * 2
            intersections = [
                intersection_weight(
                    *(
                        np.frombuffer(v.as_buffer(), dtype)
                        for v, dtype in zip(pair, dtypes)
                    )
                )
                for pair in set_pairs
            ]
            yield batch.select(["a", "b", "total"]).append_column(
                "common", pa.array(intersections, pa.float64())
            )

    shingle_sets = vectors.selectExpr(
        "node", "own + shared AS total", "shingles", "weights"
    )
    pivot_nodes = join_lookup(
        shingle_sets, pairs.select(F.col("pivot").alias("node")), ["node"], "semi"
    )
    pivot_sets = pivot_nodes.toDF(
        "pivot", "pivot_total", "pivot_shingles", "pivot_weights"
    )
    joined = join_salted(
        join_lookup(shingle_sets, pairs, ["node"]), pivot_sets, ["pivot"]
    )
    joined = joined.withColumn("total", F.col("total") + F.col("pivot_total"))
    scored = joined.mapInArrow(
        compute_intersections, "a bigint, b bigint, total double, common double"
    )
    return scored.where(
        similarity.reached(F.col("common"), F.col("total") - F.col("common"))
    ).select("a", "b")
