"""Language identification with a byte-level RNN whose predictions are mean-pooled per document.

Texts are split into consecutive fixed-size windows covering every byte, so long and short texts can share a batch.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbi.llm.arrays import lengths_to_offsets, segment_sums
from sparkbi.llm.recurrent import PADDING, ByteNetwork
from sparkbi.llm.texts import (
    Texts,
    get_byte_buffers,
    select_id_and_text,
    list_column,
    map_texts,
)
from sparkbi.llm.training import Adam, SampleLimits, sample_texts

UNDETERMINED = "und"

_WINDOW_SIZE = 64
# Sized so that the arrays for one time step fit in the CPU cache.
_WINDOWS_PER_BATCH = 1024


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: ByteNetwork

    @classmethod
    def train(
        cls,
        sample: pa.Table,
        hidden_size: int = 8,
        steps: int = 120,
        batch_size: int = 64,
        learning_rate: float = 0.06,
    ) -> "LanguageModel":
        """Train on random windows of the sampled texts, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(0)
        data, offsets = get_byte_buffers(sample["text"].combine_chunks())
        non_empty = np.flatnonzero(np.diff(offsets))
        if not len(non_empty):
            return cls([UNDETERMINED], ByteNetwork.untrained(hidden_size, 1, rng))
        languages, labels = np.unique(
            sample["label"].to_numpy()[non_empty], return_inverse=True
        )
        network = ByteNetwork.untrained(hidden_size, len(languages), rng)
        optimizer = Adam(network.weights)
        for step_size in np.linspace(learning_rate, 0, steps, endpoint=False):
            batch_indices = rng.integers(len(non_empty), size=batch_size)
            starts = offsets[non_empty[batch_indices]]
            ends = offsets[non_empty[batch_indices] + 1]
            positions = (
                rng.integers(starts, np.maximum(ends - _WINDOW_SIZE, starts) + 1)
                + np.arange(_WINDOW_SIZE)[:, None]
            )
            symbols = np.where(
                positions < ends, data.take(positions, mode="clip"), np.int16(PADDING)
            )
            optimizer.step(network.gradients(symbols, labels[batch_indices]), step_size)
        return cls(languages.tolist(), network)

    def pool(self, texts: Texts) -> np.ndarray:
        """Return each text's language probabilities averaged over all its bytes, or zeros for an empty text."""
        lengths = np.diff(texts.offsets)
        padded = np.insert(
            texts.data.astype(np.int16),
            np.repeat(texts.offsets[1:], -lengths % _WINDOW_SIZE),
            PADDING,
        )
        windows = padded.reshape(-1, _WINDOW_SIZE)
        sums = np.zeros((len(self.languages), len(windows)))
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            symbols = np.ascontiguousarray(windows[batch].T)
            sums[:, batch] = (
                self.network.label(symbols) * (symbols != PADDING)[:, None]
            ).sum(axis=0)
        offsets = lengths_to_offsets(-(-lengths // _WINDOW_SIZE))
        return np.column_stack(
            [segment_sums(row, offsets) / np.maximum(lengths, 1) for row in sums]
        ).clip(0, 1)


def fit_language_model(
    docs: DataFrame, limits: SampleLimits = SampleLimits()
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of a language-balanced sample bounded by ``limits``.

    Rows with a null ``doc_id`` or ``lang``, or with no text, are excluded from training. If no rows remain, the model
    labels every text as undetermined.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    return LanguageModel.train(sample_texts(docs, labels, limits, balanced=True))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each document from its full text.

    Returns ``doc_id``, ``lang_pred``, its probability as ``score``, and the per-language ``probabilities``.

    Null texts and texts with no letters get ``und``, score 0 and null probabilities. Ties are broken alphabetically.
    Duplicate rows and rows with a null id are processed normally; other columns are ignored.
    """

    def predict_batch(texts: Texts) -> dict:
        pooled = model.pool(texts)
        return {
            "pooled": list_column(
                pooled.ravel(), np.arange(len(texts) + 1) * pooled.shape[1]
            )
        }

    is_decidable = F.col("text").rlike(r"\p{L}") & F.lit(
        model.languages != [UNDETERMINED]
    )
    scored = map_texts(
        select_id_and_text(docs).withColumn("decidable", is_decidable),
        predict_batch,
        "pooled array<double>",
    )
    languages = F.lit(model.languages)
    score = F.array_max("pooled")
    top_language = F.element_at(
        languages, F.array_position("pooled", score).cast("int")
    )
    return scored.select(
        "doc_id",
        F.when(F.col("decidable"), top_language)
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(F.col("decidable"), score).otherwise(0.0).alias("score"),
        F.when(F.col("decidable"), F.map_from_arrays(languages, "pooled")).alias(
            "probabilities"
        ),
    )
