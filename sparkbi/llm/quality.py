"""A quality classifier based on supervised subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Words, word bigrams and character n-grams within words are hashed into one embedding table. A document is represented
by the mean of its embeddings, with each n-gram type weighted equally, and a softmax layer maps that to a score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbi.llm.arrays import (
    GOLDEN,
    hash_spans,
    mix_bits,
    lengths_to_offsets,
    owners,
    segment_sums,
)
from sparkbi.llm.texts import (
    Texts,
    select_id_and_text,
    map_texts,
    iter_text_slices,
    pack_row,
)
from sparkbi.llm.training import SampleLimits, sample_texts, softmax

QUALITY_THRESHOLD = 0.3

_CHAR_NGRAM_SIZES = range(3, 6)
_MAX_EPOCHS = 25
_SPACE = ord(" ")


@dataclass(frozen=True)
class QualityModel:
    """``vectors`` holds one embedding per hash bucket; ``output`` maps a document embedding to the two class logits."""

    vectors: np.ndarray
    output: np.ndarray

    @classmethod
    def train(
        cls,
        sample: pa.Table,
        num_buckets: int = 2**18,
        dimensions: int = 8,
        steps: int = 12_000,
        lr: float = 0.3,
    ) -> "QualityModel":
        """Fit with stochastic gradient descent, one document per step, decaying the learning rate linearly to zero.

        Runs full epochs over the sample until about ``steps`` updates are made, up to ``_MAX_EPOCHS``.
        """
        rng = np.random.default_rng(0)
        vectors = np.zeros((num_buckets, dimensions), np.float32)
        row_view = vectors.view(f"V{vectors.strides[0]}")
        output = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
        bags = [
            bag
            for texts in iter_text_slices(sample.to_batches())
            for bag in _build_ngram_bags(texts, num_buckets)
        ]
        labels = sample["label"].to_numpy()
        epochs = min(-(-steps // max(len(bags), 1)), _MAX_EPOCHS)
        doc_order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
        for doc_idx, step_size in zip(
            doc_order,
            np.linspace(lr, 0, len(doc_order), endpoint=False, dtype=np.float32),
        ):
            bucket_ids, weights = bags[doc_idx]
            embeddings = vectors.take(bucket_ids, axis=0)
            doc_embedding = weights @ embeddings
            grad_logits = softmax(doc_embedding @ output)
            grad_logits[labels[doc_idx]] -= 1
            # Scale the step with the bag size, since each embedding has little effect on the mean of a large bag.
            embeddings -= np.dot(
                weights[:, None],
                step_size / (weights @ weights) * (output @ grad_logits)[None],
            )
            row_view.put(bucket_ids, embeddings.view(row_view.dtype))
            output -= step_size / dimensions * np.outer(doc_embedding, grad_logits)
        return cls(vectors, output)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> QualityModel:
    """Fit a quality model on a sample of labelled documents, capped by ``limits``.

    ``labels`` (``doc_id``, ``label``) marks documents as good (1) or bad (0). Null and other labels are ignored. If no
    document is labelled, the model scores everything 0.5.
    """
    valid_labels = labels.select(
        "doc_id", F.col("label").cast("int").alias("label")
    ).where("label IN (0, 1)")
    return QualityModel.train(sample_texts(docs, valid_labels, limits))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, computed from the full text of each row.

    Null and empty texts get the score learned for a text without words. Duplicate rows and rows with a null id are
    scored like any other, and other columns are ignored.
    """
    return _with_score(select_id_and_text(docs), model)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged."""
    return (
        _with_score(select_id_and_text(docs, pack_row()), model)
        .where(F.col("score") >= threshold)
        .select("row.*")
    )


def _with_score(df: DataFrame, model: QualityModel) -> DataFrame:
    # Averaging commutes with the output layer, so tasks only need each bucket's logit margin (label 1 minus label 0).
    margins = model.vectors @ (model.output[:, 1] - model.output[:, 0])
    return map_texts(
        df, lambda texts: {"score": _predict_scores(texts, margins)}, "score double"
    )


def _predict_scores(texts: Texts, margins: np.ndarray) -> np.ndarray:
    features = _hash_ngrams(texts, len(margins))
    means = [
        segment_sums(margins.take(ids), offsets) / np.maximum(np.diff(offsets), 1)
        for ids, offsets in features
    ]
    return softmax(np.stack([np.zeros(len(texts)), np.mean(means, axis=0)]), axis=0)[1]


def _build_ngram_bags(
    texts: Texts, num_buckets: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct bucket ids and their weights in its mean embedding."""
    features = _hash_ngrams(texts, num_buckets)
    keys = np.concatenate(
        [owners(offsets) * num_buckets + ids for ids, offsets in features]
    )
    ngram_counts = np.concatenate(
        [np.diff(offsets)[owners(offsets)] for _, offsets in features]
    )
    keys, inverse = np.unique(keys, return_inverse=True)
    weights = np.bincount(inverse, 1 / (ngram_counts * len(features))).astype(
        np.float32
    )
    splits = keys.searchsorted(np.arange(1, len(texts)) * num_buckets)
    return list(
        zip(
            np.split((keys % num_buckets).astype(np.int32), splits),
            np.split(weights, splits),
        )
    )


def _hash_ngrams(texts: Texts, num_buckets: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return, for each n-gram type, the bucket ids of all occurrences and the per-text offsets into them."""
    padded = [f" {text} " for text in texts.rows["text"].to_pylist()]
    text_offsets = lengths_to_offsets([len(text) for text in padded])
    codepoints = np.maximum(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32), _SPACE
    ).astype(np.uint64)
    in_word = codepoints != _SPACE
    word_boundaries = np.flatnonzero(np.diff(in_word)) + 1
    word_offsets = word_boundaries[::2].searchsorted(text_offsets)
    # Append an end-of-text token. It has the most weight in short texts and is the only feature of an empty one.
    tokens = np.insert(
        hash_spans(codepoints, word_boundaries[::2], word_boundaries[1::2]),
        word_offsets[1:],
        GOLDEN,
    )
    token_offsets = word_offsets + np.arange(len(text_offsets))
    # Bigrams are hashed by the difference of their word hashes, so all bigrams of a repeated word share one embedding.
    bigrams = mix_bits(np.delete(np.diff(tokens), token_offsets[1:-1] - 1))
    features = [(tokens, token_offsets), (bigrams, word_offsets)]
    ngrams = (codepoints[:-1] * GOLDEN + codepoints[1:]) * GOLDEN
    valid = np.ones(len(codepoints) - 1, bool)
    for size in _CHAR_NGRAM_SIZES:
        ngrams = (ngrams[:-1] + codepoints[size - 1 :]) * GOLDEN
        valid = valid[:-1] & in_word[size - 2 : -1]
        starts = np.flatnonzero(valid)
        features.append((ngrams[starts], starts.searchsorted(text_offsets)))
    return [
        (((hashes >> 32) * num_buckets >> 32).view(np.int64), offsets)
        for hashes, offsets in features
    ]
