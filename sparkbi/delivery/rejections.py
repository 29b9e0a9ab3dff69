"""Predict which rows the row service will reject, so they can be fixed before delivery."""

import json
import math
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.delivery.answers import TRACK, USER_DAY_KEY, extract_response_message
from sparkbi.operators.joins import Lookup, join_lookup
from sparkbi.registry import job
from sparkbi.sinks.tables import save_report
from sparkbi.sources.tables import read_table
from sparkbi.storage import Location
from sparkbi.workspace import materialize, new_run_dir

# The response message the row service returns when it rejects a row's content.
REJECTION_MESSAGE = "invalid attribute"

# Binary features, as SQL predicates, for conditions that might cause a rejection.
FEATURES = {
    "email_missing": "email IS NULL",
    "email_without_at": "NOT contains(email, '@')",
    "email_malformed": "contains(email, '@') AND email NOT RLIKE '^[^@ ]+@[^@ ]+[.][^@ ]+$'",
    "name_missing": "coalesce(store_name, '') = ''",
    "name_over_64": "length(store_name) > 64",
    "name_over_255": "length(store_name) > 255",
    "name_with_control_or_quote": r"""store_name RLIKE r'[\p{Cntrl}"]'""",
    "country_missing": "coalesce(country, '') = ''",
    "order_count_missing": "order_count IS NULL",
    "order_count_not_positive": "order_count <= 0",
    "consent_missing": "opted_in IS NULL",
    "opted_out": "NOT opted_in",
    "last_order_missing": "last_order_at IS NULL",
}

# A feature gets a nonzero weight only if its association with rejections exceeds roughly this many standard errors.
_REQUIRED_EVIDENCE = 3.0


@dataclass(frozen=True)
class RejectionModel:
    """A logistic regression model over ``FEATURES``."""

    intercept: float
    weights: dict[str, float]

    def risk(self) -> Column:
        """Return a row's predicted rejection probability. Requires the feature columns."""
        logit = sum(
            (F.col(feature) * weight for feature, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-logit))

    def save(self, spark: SparkSession, path: str) -> None:
        Location(spark, path).write_text(json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RejectionModel":
        return cls(**json.loads(Location(spark, path).read_text()))


def with_features(users: DataFrame) -> DataFrame:
    """Return each row's ID, user and day, with its features encoded as 0 or 1."""
    feature_exprs = (
        f"tinyint(({predicate}) IS TRUE) AS {feature}"
        for feature, predicate in FEATURES.items()
    )
    return users.selectExpr("record_id", *USER_DAY_KEY, *feature_exprs)


def count_examples(users: DataFrame, call_log: DataFrame) -> DataFrame:
    """Count sent rows by day, feature values and ``label`` (1 for rejected).

    These counts are sufficient for training and evaluation, and the result size doesn't grow with the user count.
    """
    calls = call_log.where((F.col("service") == TRACK) & F.col("user_key").isNotNull())
    labels = calls.groupBy(
        "table_partition", F.col("user_key").alias("external_id")
    ).agg(
        F.bool_or(extract_response_message(F.col("body")).eqNullSafe(REJECTION_MESSAGE))
        .cast("double")
        .alias("label")
    )
    labelled = join_lookup(with_features(users), Lookup.of(labels), USER_DAY_KEY)
    return labelled.groupBy("table_partition", *FEATURES, "label").count()


def fit_model(examples: DataFrame) -> RejectionModel:
    """Fit a sparse logistic regression. The L1 penalty zeroes out noise features and shrinks as the sample grows."""
    num_rows, num_rejected = _count_classes(examples)
    if num_rejected in (0, num_rows):
        return RejectionModel(
            math.log((num_rejected + 1) / (num_rows - num_rejected + 1)), {}
        )
    rejection_rate = num_rejected / num_rows
    l1_penalty = _REQUIRED_EVIDENCE * math.sqrt(
        rejection_rate * (1 - rejection_rate) / num_rows
    )
    estimator = LogisticRegression(
        weightCol="count",
        family="binomial",
        elasticNetParam=1.0,
        regParam=l1_penalty,
        tol=1e-4,
    )
    model = estimator.fit(
        examples.withColumn("features", array_to_vector(F.array(*FEATURES)))
    )
    weights = {
        feature: float(weight)
        for feature, weight in zip(FEATURES, model.coefficients.toArray())
        if weight
    }
    return RejectionModel(model.intercept, weights)


def evaluate_model(model: RejectionModel, examples: DataFrame) -> DataFrame:
    """Return one row with the total and rejected example counts and the ROC AUC (null unless both classes occur)."""
    num_rows, num_rejected = _count_classes(examples)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="count", numBins=0
    )
    auc = (
        evaluator.evaluate(examples.withColumn("risk", model.risk()))
        if 0 < num_rejected < num_rows
        else None
    )
    return examples.sparkSession.range(1, numPartitions=1).select(
        F.lit(num_rows).cast("bigint").alias("labelled_rows"),
        F.lit(num_rejected).cast("bigint").alias("rejected_rows"),
        F.lit(auc).cast("double").alias("roc_auc"),
    )


def _count_classes(examples: DataFrame) -> tuple[int, int]:
    num_rows, num_rejected = examples.agg(
        F.sum("count"), F.sum(F.when(F.col("label") == 1, F.col("count")))
    ).first()
    return num_rows or 0, num_rejected or 0


@job
def delivery_rejection_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    score_from: str = "2022-09-17",
    stored_model: str | None = None,
) -> DataFrame:
    """Train a rejection model on earlier responses, and score the rows dated ``score_from`` or later.

    The model is saved as ``model.json``; pass that file as ``stored_model`` to score without training.
    """
    target = target or new_run_dir(spark, "delivery_rejection_model")
    users = read_table(spark, data_dir, "user_attributes")
    should_score = F.col("table_partition") >= date.fromisoformat(score_from)
    examples = materialize(
        count_examples(users, read_table(spark, data_dir, "delivery_log"))
    )
    model = (
        RejectionModel.load(spark, stored_model)
        if stored_model
        else fit_model(examples.where(~should_score))
    )
    model.save(spark, f"{target}/model.json")
    save_report(
        evaluate_model(model, examples.where(should_score)), target, "model_quality"
    )
    return with_features(users.where(should_score)).select(
        "record_id", "table_partition", model.risk().alias("risk")
    )
