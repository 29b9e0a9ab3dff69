"""Shared training utilities: size-bounded sampling, softmax and the Adam optimizer."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbi.llm.texts import select_id_and_text
from sparkbi.operators.joins import Lookup, join_lookup

_HASH_RANGE = 2**52


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text size of a training sample.

    Texts larger than a tenth of ``text_bytes`` are excluded so that they don't dominate the sample.
    """

    rows: int = 4000
    text_bytes: int = 8 * 1024 * 1024


def held_out(folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null ID are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(True))


def sample_rows(df: DataFrame, limit: int, stratify_by: str | None = None) -> DataFrame:
    """Sample at most ``limit`` rows by row hash, balancing the strata as evenly as possible.

    Without ``stratify_by``, all rows form one stratum. The added ``turn`` column is a row's expected rank within its
    stratum. Rows are filtered on it first to avoid sorting the full input.
    """
    hash_fraction = F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_RANGE)) / _HASH_RANGE
    if stratify_by:
        counted_df = join_lookup(
            df, Lookup.of(df.groupBy(stratify_by).count()), [stratify_by]
        )
    else:
        counted_df = df.withColumn("count", F.lit(df.count()))
    ranked_df = counted_df.withColumn("turn", hash_fraction * F.col("count")).drop(
        "count"
    )
    return ranked_df.where(F.col("turn") < 2 * limit + 10).orderBy("turn").limit(limit)


def sample_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, balanced: bool = False
) -> pa.Table:
    """Collect a sample of untruncated texts and their labels in a deterministic pseudorandom order.

    ``labels`` must have ``doc_id`` and ``label`` columns.
    """
    labeled_df = labels.select("doc_id", "label").dropna()
    sampled_df = sample_rows(labeled_df, limits.rows, "label" if balanced else None)
    size = F.octet_length("text") + 1
    window = Window.orderBy("turn", "text").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        select_id_and_text(docs)
        .join(F.broadcast(sampled_df), "doc_id")
        .where(size <= limits.text_bytes // 10)
        .select(
            "text",
            "label",
            F.row_number().over(window).alias("place"),
            F.sum(size).over(window).alias("so_far"),
        )
        .where((F.col("place") <= limits.rows) & (F.col("so_far") <= limits.text_bytes))
        .toArrow()
        .sort_by("place")
        .select(["text", "label"])
    )


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis, keepdims=True)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weight arrays in place."""

    def __init__(self, weights: list[np.ndarray]) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
