"""Sorts the repeated suffixes of a set of texts by prefix doubling with discarding (Dementiev et al., 2008).

A position's rank represents a fixed-length prefix of its suffix. Pairing it with the rank one prefix length ahead and
sorting the pairs gives ranks for prefixes twice as long. A position is discarded as soon as no other document shares
its rank, and doubling stops when no positions remain or the prefixes reach the target length.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbi.llm.scratch import Scratch

# Initial ranks are raw substrings of this length. In prose, nearly all shorter ones recur, so they'd discard nothing.
_SEED_BYTES = 13
_RANK_PAIR_KEY = ["rank", "next_rank"]


def rank_repeated_suffixes(
    texts: DataFrame, length: int, scratch: Scratch
) -> DataFrame:
    """Rank the positions whose next ``length`` bytes occur in more than one document.

    ``texts`` has a unique ``text_id``, a ``doc_id`` and the binary ``text``. Returns ``text_id``, ``position``,
    ``doc_id``, a ``rank`` that orders the substrings and ties only for identical ones, and ``first_doc``, the smallest
    ``doc_id`` containing the substring.
    """
    seed_length = min(_SEED_BYTES, (length + 1) // 2)
    offsets = [min(seed_length, length - seed_length)]
    while (prefix_length := seed_length + sum(offsets)) < length:
        offsets.append(min(prefix_length, length - prefix_length))

    pairs = _build_seed_pairs(texts, length, seed_length, offsets)
    ranks = scratch.store(_rank_pairs(pairs))
    for offset in offsets[1:]:
        if ranks.isEmpty():
            break
        lookahead_window = (
            Window.partitionBy("text_id")
            .orderBy("position")
            .rangeBetween(offset, offset)
        )
        paired = _rerank(pairs, ranks).withColumn(
            "next_rank", F.first("rank").over(lookahead_window)
        )
        pairs = scratch.store(paired.where("next_rank IS NOT NULL").drop("first_doc"))
        ranks = scratch.store(_rank_pairs(pairs))
    return _rerank(pairs, ranks)


def _build_seed_pairs(
    texts: DataFrame, length: int, seed_length: int, offsets: list[int]
) -> DataFrame:
    """Build the initial rank pairs at the positions that later offsets reach from the start of a full window."""
    position = F.col("position")
    num_windows = F.octet_length("text") - length + 1
    shifts = reduce(
        lambda acc, offset: acc | {total + offset for total in acc}, offsets[1:], {0}
    )
    is_reachable = reduce(
        Column.__or__,
        (position.between(shift, num_windows + shift - 1) for shift in shifts),
    )
    return (
        texts.where(num_windows > 0)
        .withColumn(
            "position", F.explode(F.sequence(F.lit(0), num_windows + max(shifts) - 1))
        )
        .where(is_reachable)
        .select(
            "text_id",
            "position",
            "doc_id",
            F.substring("text", position + 1, seed_length).alias("rank"),
            F.substring("text", position + 1 + offsets[0], seed_length).alias(
                "next_rank"
            ),
        )
    )


def _rank_pairs(pairs: DataFrame) -> DataFrame:
    """Assign a ``new_rank`` to each pair found in multiple documents. Duplicates are combined before the shuffle."""
    return (
        pairs.groupBy(_RANK_PAIR_KEY)
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .where("first_doc < last_doc")
        .select(*_RANK_PAIR_KEY, "first_doc")
        .orderBy(_RANK_PAIR_KEY)
        .withColumn("new_rank", F.monotonically_increasing_id())
    )


def _rerank(pairs: DataFrame, ranks: DataFrame) -> DataFrame:
    """Replace each rank pair with its new rank, dropping unmatched positions.

    No other step reuses this join's shuffles, so adaptive query execution can split a hot pair's skewed partition.
    """
    return pairs.join(ranks, _RANK_PAIR_KEY).selectExpr(
        "text_id", "position", "doc_id", "new_rank AS rank", "first_doc"
    )
