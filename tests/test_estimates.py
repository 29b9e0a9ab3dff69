"""Validate approximate results against exact counts and model predictions against holdout days."""

import random
from datetime import date
from itertools import accumulate

import numpy as np
import pytest

from sparkbi.delivery.monitoring import (
    approx_split_bounds,
    estimate_audience,
    estimate_latency,
    estimate_split_bounds,
)
from sparkbi.delivery.rejections import delivery_rejection_model
from tests.rows import ERROR_RESPONSE, SUCCESS_RESPONSE, make_call, make_user
from tests.support import collect_sorted, run_sql, read_stored_rows


def test_audience_estimates_are_within_tolerance_and_skip_missing_keys(spark):
    users_df = spark.range(600_000).selectExpr(
        "date_add(DATE'2022-09-12', int(id div 200000)) AS table_partition",
        "CASE WHEN id < 200000 THEN if(id % 2 = 0, '', NULL) ELSE string(id div 2 % 150000) END AS external_id",
    )
    assert collect_sorted(estimate_audience(users_df)) == [
        (
            date(2022, 9, 12 + day),
            200_000,
            pytest.approx(daily_users, rel=0.03),
            pytest.approx(cumulative_users, rel=0.03),
        )
        for day, (daily_users, cumulative_users) in enumerate(
            [(0, 0), (100_000, 100_000), (100_000, 150_000)]
        )
    ]


def test_latency_quantiles_deduplicate_calls(spark):
    calls_df = spark.range(150_000).selectExpr(
        "least(id, 100000) AS call_id",
        "'track' AS service",
        "DATE'2022-09-12' AS table_partition",
        "int(nullif(least(id, 100000), 0)) AS latency_ms",
    )
    [(count, *quantiles)] = collect_sorted(
        estimate_latency(calls_df), "call_count", "p50_ms", "p95_ms", "p99_ms"
    )
    assert count == 100_000
    assert quantiles == pytest.approx([50_000, 95_000, 99_000], abs=200)


def test_split_bounds_balance_skewed_keys(spark):
    keys = np.arange(200_000, dtype=np.int64) ** 3
    splits = collect_sorted(
        estimate_split_bounds(
            spark.range(len(keys)).selectExpr("id * id * id AS key"), "key", 10
        )
    )
    assert [size for *_, size in splits] == [
        ((keys >= low) & (keys <= high)).sum() for _, low, high, _ in splits
    ]
    running_totals = list(accumulate(size for *_, size in splits))
    assert running_totals == pytest.approx(
        list(range(20_000, 200_001, 20_000)), abs=400
    ) and running_totals[-1] == len(keys)
    assert all(
        previous[2] < current[1] for previous, current in zip(splits, splits[1:])
    )


@pytest.mark.parametrize("rows", [0, 1, 3, 23])
def test_split_bounds_handle_empty_and_small_tables(spark, tables, rows):
    splits = collect_sorted(
        approx_split_bounds(
            spark,
            tables.add("user_attributes", [make_user(2**62 + n) for n in range(rows)]),
        )
    )
    assert [split[0] for split in splits] == list(range(10))
    assert all((low is None) == (size == 0) for _, low, _, size in splits)
    assert list(accumulate(split[3] for split in splits)) == pytest.approx(
        [rows * n / 10 for n in range(1, 11)], abs=1
    )


def roc_auc(scores, labels):
    positives = np.array(scores)[labels]
    negatives = np.array(scores)[~labels]
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_model_auc_is_comparable_to_baseline_on_holdout_days(
    spark, data_root, target, scale
):
    data_dir = str(data_root / scale)
    risk_by_id = dict(
        collect_sorted(
            delivery_rejection_model(spark, data_dir, target), "record_id", "risk"
        )
    )
    holdout = run_sql(
        """SELECT record_id, coalesce(NOT contains(email, '@'), false)::INT AS rule,
                  bool_or(coalesce(body = '{"message": "invalid attribute"}', false)) AS rejected
           FROM user_attributes JOIN delivery_log USING (table_partition)
           WHERE service = 'track' AND user_key = external_id AND table_partition >= '2022-09-17' GROUP BY ALL""",
        data_dir,
    ).to_pydict()
    labels = np.array(holdout["rejected"])
    auc = roc_auc([risk_by_id[record_id] for record_id in holdout["record_id"]], labels)
    assert auc >= roc_auc(holdout["rule"], labels) - 0.03 > 0.5
    assert all(0 <= risk <= 1 for risk in risk_by_id.values())
    assert read_stored_rows(target, "_reports/model_quality") == [
        (len(labels), labels.sum(), pytest.approx(auc))
    ]


def test_training_excludes_holdout_days_and_saved_model_reproduces_scores(
    spark, tables, target
):
    rng = random.Random(4)
    users = [
        make_user(n, str(n), n % 7, country=rng.choice(["A", None])) for n in range(400)
    ]
    data_dir = tables.add("user_attributes", users)

    def make_delivery_log(days, rejected_country):
        return [
            make_call(
                n,
                str(n),
                (
                    ERROR_RESPONSE
                    if row["country"] == rejected_country
                    else SUCCESS_RESPONSE
                ),
                n % 7,
            )
            for n, row in enumerate(users)
            if n % 7 in days
        ]

    assert {
        risk for *_, risk in collect_sorted(delivery_rejection_model(spark, data_dir))
    } == {0.5}
    tables.add("delivery_log", make_delivery_log(range(5), None))
    predictions = collect_sorted(delivery_rejection_model(spark, data_dir, target))
    assert all(
        (risk > 0.5) == (users[n]["country"] is None) for n, _, risk in predictions
    )
    tables.add("delivery_log", make_delivery_log([5, 6], "A"))
    assert [
        row[2] for row in collect_sorted(delivery_rejection_model(spark, data_dir))
    ] == pytest.approx([row[2] for row in predictions])
    all_predictions_df = delivery_rejection_model(
        spark, data_dir, score_from="2000-01-01", stored_model=f"{target}/model.json"
    )
    assert set(predictions) < set(collect_sorted(all_predictions_df))
