"""License detection: classify paragraphs with logistic regression on word n-grams, then confirm by template matching.

The model is sparse: it has weights only for the unigrams and bigrams in the license templates. It is fitted on a
bounded training set and embedded in the query plan as a literal, so the scan uses only built-in expressions and
needs no shuffle.
"""

import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbi.functions.json_text import json_literal
from sparkbi.llm.license_templates import TEMPLATE_PREFIXES, HARD_NEGATIVES, TEMPLATES
from sparkbi.llm.texts import select_id_and_text
from sparkbi.llm.training import Adam, sample_rows, softmax

UNKNOWN = "unknown"

_STOP_WORDS = "a an and any are as at be but by for in into is it no of on or that the this to was with".split()
_EXAMPLES_PER_FAMILY = 90
_CALIBRATION_FOLD = 4
_WEIGHT_DECAY = 2e-4


@dataclass(frozen=True)
class LicenseModel:
    """A fitted license classifier.

    ``classes`` starts with the unknown class. ``templates`` maps each family to the n-grams of each of its templates.
    """

    classes: list[str]
    weights: dict[str, list[float]]
    intercepts: list[float]
    templates: dict[str, list[list[str]]]


def fit_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    background_size: int = 300,
) -> LicenseModel:
    """Fit the classifier on augmented templates and calibrate its probabilities on a holdout set.

    The unknown class is trained on hard negatives and up to ``background_size`` paragraphs from ``docs`` that share no
    bigram with any template. ``docs`` may be empty.
    """
    originals = [
        (family, text) for family, texts in templates.items() for text in texts
    ]
    records = [
        {"family": family, "text": text}
        for family, text in [*originals, *_augment_templates(templates)]
    ]
    examples_df = docs.sparkSession.range(0, 1, 1, 1).select(
        F.inline(json_literal(records, "array<struct<family: string, text: string>>"))
    )
    examples = examples_df.select(
        "family", _extract_ngrams(_tokenize(F.col("text")))
    ).collect()
    template_ngrams = {family: [] for family in templates}
    for family, ngrams in examples[: len(originals)]:
        template_ngrams[family].append(ngrams)
    vocabulary = sorted(
        {ngram for _, ngrams in examples[: len(originals)] for ngram in ngrams}
    )
    bigrams = {ngram for ngram in vocabulary if " " in ngram}
    negatives = filter(
        bigrams.isdisjoint, _sample_background(docs, vocabulary, background_size)
    )
    examples += [(UNKNOWN, ngrams) for ngrams in negatives]

    classes = [UNKNOWN, *templates]
    features = np.array(
        [
            [ngram in ngrams for ngram in vocabulary] + [True]
            for ngrams in (set(g) for _, g in examples)
        ]
    )
    labels = np.array([classes.index(family) for family, _ in examples])
    is_holdout = (np.arange(len(examples)) % _CALIBRATION_FOLD == 0) & (
        np.arange(len(examples)) >= len(originals)
    )
    weights = _calibrate(
        _fit_logistic_regression(features[~is_holdout], labels[~is_holdout]),
        features[is_holdout],
        labels[is_holdout],
    )
    *ngram_weights, intercepts = weights.round(3).tolist()
    return LicenseModel(
        classes, dict(zip(vocabulary, ngram_weights)), intercepts, template_ngrams
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_overlap: float = 0.7,
    separator: str = "\n",
) -> DataFrame:
    """Split each text into paragraphs on the regular expression ``separator`` and classify each paragraph.

    Returns ``doc_id``, the most likely confirmed ``license`` (or ``unknown``) with its ``probability``, all confirmed
    ``licenses``, and ``findings``. A finding is a paragraph that reaches ``min_probability`` for a license family. Its
    overlap is the fraction of the best-matching template's n-grams that it contains, and it is confirmed if that
    overlap is at least ``min_overlap``.

    Null and empty texts have no findings. Ties between licenses are broken alphabetically. Duplicate rows and rows
    with a null id are processed normally; other columns are ignored.
    """
    weights = json_literal(model.weights, "map<string, array<double>>")
    templates = json_literal(model.templates, "map<string, array<array<string>>>")

    def with_odds(paragraph: Column) -> Column:
        def add_weights(logits: Column, ngram: Column) -> Column:
            return F.zip_with(
                logits, weights[ngram], lambda logit, weight: logit + weight
            )

        def to_odds(logits: Column) -> Column:
            return F.transform(logits, lambda logit: F.exp(logit - F.array_max(logits)))

        return paragraph.withField(
            "odds",
            F.aggregate(paragraph.grams, F.lit(model.intercepts), add_weights, to_odds),
        )

    def build_finding(paragraph: Column) -> Column:
        family = F.element_at(
            F.lit(model.classes), F.array_position(paragraph.odds, 1.0).cast("int")
        )
        overlaps = F.transform(
            templates[family],
            lambda template: F.size(F.array_intersect(template, paragraph.grams))
            / F.size(template),
        )
        return F.struct(
            paragraph.number.alias("paragraph"),
            family.alias("family"),
            (
                1
                / F.aggregate(
                    paragraph.odds, F.lit(0.0), lambda total, odds: total + odds
                )
            ).alias("probability"),
            F.array_max(overlaps).alias("overlap"),
        )

    paragraphs = F.transform(F.split("text", separator), _tokenize)
    paragraphs = F.transform(
        paragraphs,
        lambda words, i: F.struct(
            i.alias("number"),
            _extract_known_ngrams(words, model.weights).alias("grams"),
        ),
    )
    # Skip paragraphs with no known n-grams: they would be scored on the intercepts alone and match no template.
    paragraphs = F.filter(paragraphs, lambda paragraph: paragraph.grams.isNotNull())
    findings = F.transform(F.transform(paragraphs, with_odds), build_finding)
    findings = F.filter(
        findings,
        lambda finding: (finding.family != UNKNOWN)
        & (finding.probability >= min_probability),
    )

    confirmed = F.filter("findings", lambda finding: finding.overlap >= min_overlap)
    ranked = F.transform(
        confirmed,
        lambda finding: F.struct(
            -finding.probability, finding.family, finding.alias("found")
        ),
    )
    best = F.array_min(ranked).found
    return (
        select_id_and_text(docs)
        .select("doc_id", findings.alias("findings"))
        .select(
            "doc_id",
            F.coalesce(best.family, F.lit(UNKNOWN)).alias("license"),
            best.probability.alias("probability"),
            F.sort_array(F.array_distinct(confirmed.family)).alias("licenses"),
            "findings",
        )
    )


def _tokenize(paragraph: Column) -> Column:
    normalized = F.replace(F.lower(paragraph), F.lit("licenc"), F.lit("licens"))
    words = F.regexp_extract_all(normalized, F.lit(r"[\pL\pN]+"), 0)
    return F.filter(words, lambda word: ~word.isin(_STOP_WORDS))


def _extract_ngrams(words: Column) -> Column:
    bigrams = F.zip_with(
        words,
        F.slice(words, 2, F.size(words)),
        lambda left, right: F.concat(left, F.lit(" "), right),
    )
    return F.array_union(words, F.array_compact(bigrams))


def _extract_known_ngrams(words: Column, vocabulary: Iterable[str]) -> Column:
    """Return the in-vocabulary n-grams, or null if there are none.

    Assumes that the vocabulary contains both words of each of its bigrams.
    """
    known_words = [ngram for ngram in vocabulary if " " not in ngram]
    known_ngrams = F.filter(
        _extract_ngrams(words), lambda ngram: ngram.isin(*vocabulary)
    )
    return F.when(F.exists(words, lambda word: word.isin(known_words)), known_ngrams)


def _augment_templates(
    templates: Mapping[str, Sequence[str]],
) -> Iterator[tuple[str, str]]:
    """Yield labeled template variations with a random prefix, noise words and, for long templates, word dropout."""
    rng = random.Random(0)
    noise_words = " ".join(HARD_NEGATIVES).split()
    for family, texts in [*templates.items(), *[(UNKNOWN, ("", *HARD_NEGATIVES))] * 3]:
        for _ in range(_EXAMPLES_PER_FAMILY):
            words = rng.choice(texts).split()
            words = [word for word in words if len(words) < 8 or rng.random() > 0.1]
            yield family, " ".join(
                [
                    rng.choice(TEMPLATE_PREFIXES),
                    *words,
                    *rng.sample(noise_words, rng.randrange(5)),
                ]
            )


def _sample_background(
    docs: DataFrame, vocabulary: Sequence[str], limit: int
) -> list[list[str]]:
    """Sample up to ``limit`` documents and return the in-vocabulary n-grams of one paragraph from each."""
    texts = select_id_and_text(docs)
    sampled = texts.join(
        F.broadcast(sample_rows(texts.select("doc_id"), limit)), "doc_id"
    )
    paragraphs = F.split("text", "\n")
    paragraph = F.get(paragraphs, F.pmod(F.hash("text"), F.size(paragraphs)))
    ngrams_df = sampled.select(
        "turn", _extract_known_ngrams(_tokenize(paragraph), vocabulary).alias("grams")
    )
    return [
        row.grams or []
        for row in ngrams_df.orderBy("turn", "grams").limit(limit).collect()
    ]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, steps: int = 150
) -> np.ndarray:
    """Fit a multinomial logistic regression with a small L2 penalty. The last feature is the intercept term."""
    features = features.astype(np.float32)
    targets = np.eye(labels.max() + 1, dtype=np.float32)[labels]
    weights = np.zeros((features.shape[1], targets.shape[1]), np.float32)
    optimizer = Adam([weights])
    for learning_rate in np.linspace(0.3, 0, steps, endpoint=False):
        errors = softmax(features @ weights) - targets
        optimizer.step(
            [features.T @ errors / len(labels) + _WEIGHT_DECAY * weights], learning_rate
        )
    return weights.astype(np.float64)


def _calibrate(
    weights: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the weights adjusted by the temperature and unknown-class bias that maximize holdout likelihood."""
    logits = features @ weights
    is_unknown = np.arange(weights.shape[1]) == 0

    def log_likelihood(params: tuple[float, float]) -> float:
        scale, bias = params
        return np.log(
            softmax(logits * scale + bias * is_unknown)[np.arange(len(labels)), labels]
        ).sum()

    scale, bias = max(
        product(np.geomspace(0.5, 3, 12), np.linspace(-3, 3, 13)), key=log_likelihood
    )
    calibrated = weights * scale
    calibrated[-1] += bias * is_unknown
    return calibrated
