"""Tests for model accuracy on holdout rows of the sample dataset and behaviour on small edge-case inputs."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from motorbook.models import anomalies, queries, regression
from motorbook.models.evaluation import evaluate_probabilities
from motorbook.models.regression import Regression
from motorbook.models.segments import STYLE_FEATURES
from motorbook.session import parallel_map
from tests.support import assert_same_rows, data_dir, to_sorted_rows

SCORERS = (
    queries.claim_propensity_model,
    queries.claim_reopen_model,
    queries.claim_severity_model,
    queries.driver_segments,
    queries.expected_premium_model,
)


def run_models(spark, input_dir: str, *models) -> dict:
    return dict(
        zip(
            models,
            parallel_map(
                spark, lambda model: model(spark, input_dir).toArrow(), models
            ),
        )
    )


@pytest.fixture(scope="module")
def sample(spark) -> dict:
    return run_models(spark, data_dir("sf0.1"), *SCORERS, queries.model_accuracy_report)


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir) -> dict:
    return run_models(
        spark,
        awkward_dir,
        *SCORERS,
        queries.rating_relativities,
        queries.claim_anomaly_scores,
    )


def roc_area(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


@pytest.mark.parametrize(
    ("name", "model", "least_area"),
    [
        ("propensity", queries.claim_propensity_model, 0.62),
        ("reopening", queries.claim_reopen_model, 0.68),
    ],
)
def test_classifiers_are_calibrated_and_meet_minimum_holdout_auc(
    sample, name, model, least_area
):
    scored_df = (
        sample[model]
        .to_pandas()
        .set_axis(["id", "is_training", "label", "probability"], axis=1)
    )
    train_df = scored_df[scored_df.is_training]
    holdout_df = scored_df[~scored_df.is_training]
    assert train_df.probability.mean() == pytest.approx(train_df.label.mean(), abs=0.01)
    auc = roc_area(holdout_df.label, holdout_df.probability)
    assert auc >= least_area
    report_df = (
        sample[queries.model_accuracy_report]
        .to_pandas()
        .set_index(["model", "is_training"])
    )
    assert report_df.roc_area[name, False] == pytest.approx(auc, abs=1e-6)


def test_severity_model_beats_mean_baseline_on_holdout(sample):
    scored_df = sample[queries.claim_severity_model].to_pandas()
    train_df = scored_df[scored_df.is_training]
    holdout_df = scored_df[~scored_df.is_training]

    def compute_deviance(prediction) -> float:
        ratio = holdout_df.claim_amount / prediction
        return (ratio - 1 - np.log(ratio)).mean()

    assert train_df.expected_amount.mean() == pytest.approx(
        train_df.claim_amount.mean(), rel=0.1
    )
    assert compute_deviance(holdout_df.expected_amount) <= 0.75 * compute_deviance(
        train_df.claim_amount.mean()
    )


def test_segments_are_compact_and_assign_policies_to_nearest_centroid(sample):
    segments_df = sample[queries.driver_segments].to_pandas()
    features = segments_df[list(STYLE_FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(segments_df.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == segments_df.segment).mean() >= 0.98
    assert (
        distances[np.arange(len(segments_df)), segments_df.segment].sum()
        <= 0.6 * (scaled**2).to_numpy().sum()
    )


def test_fair_premiums_preserve_portfolio_total_and_beat_midpoint_baseline(sample):
    priced_df = (
        sample[queries.expected_premium_model]
        .to_pandas()
        .dropna(subset="premium_amount")
    )
    assert priced_df.fair_premium.sum() == pytest.approx(priced_df.premium_amount.sum())
    rank_corr = (
        priced_df[["fair_premium", "expected_premium_midpoint"]]
        .rank()
        .corrwith(priced_df.premium_amount.rank())
    )
    assert rank_corr.fair_premium > rank_corr.expected_premium_midpoint + 0.2


SCORED_ROWS = {
    queries.claim_propensity_model: """
        SELECT policy_id, start_date < '2025-01-01', coalesce(policy_id IN (SELECT policy_id FROM raw_claims), false)
        FROM policy_terms WHERE start_date <= '2025-12-31'""",
    queries.claim_reopen_model: """
        SELECT claim_id, filed_date < '2025-01-01', coalesce(last_payment_date > filed_date, false)
        FROM latest_claims LEFT JOIN payout_rollup USING (claim_id)
        WHERE status = 'CLOSED' AND filed_date IS NOT NULL""",
    queries.claim_severity_model: """
        SELECT claim_id, filed_date < '2025-01-01', claim_amount
        FROM latest_claims WHERE filed_date IS NOT NULL AND claim_amount > 0 AND isfinite(claim_amount)""",
    queries.driver_segments: """
        SELECT policy_id, avg(speed), avg((speed > 80)::INT), avg((hard_braking_event IS TRUE)::INT),
               avg((hour("timestamp") NOT BETWEEN 5 AND 21)::INT)
        FROM timed_readings WHERE speed >= 0 AND isfinite(speed) GROUP BY 1""",
    queries.expected_premium_model: """
        SELECT policy_id, customer_id FROM policy_terms WHERE end_date IS NULL OR end_date > '2025-12-31'""",
    queries.rating_relativities: """
        SELECT policy_type, risk_category, state, count(*),
               sum((SELECT count(*) FROM raw_claims WHERE policy_id = facts.policy_id))::BIGINT
        FROM fact_policy_risk_profile facts GROUP BY 1, 2, 3""",
    queries.claim_anomaly_scores: "SELECT claim_id, policy_id, claim_type, claim_amount FROM latest_claims",
}


def test_rating_factors_match_marginal_totals_on_edge_cases(awkward):
    cells_df = awkward[queries.rating_relativities].to_pandas()
    for factor in ("policy_type", "risk_category", "state"):
        levels = cells_df.groupby(factor, dropna=False)
        assert list(levels.fitted_claims.sum()) == pytest.approx(
            list(levels.claim_count.sum()), rel=1e-3, abs=0.01
        )


def test_regression_fits_on_training_rows_only(spark, tmp_path):
    rng = random.Random(1)
    rates = {"a": 0.2, None: 0.7}
    rows = [
        (True, kind, 1.0, rng.random() < rate)
        for kind, rate in rates.items()
        for _ in range(1000)
    ]
    rows += [
        (False, "a", 1.0, True),
        (False, "unseen", math.nan, True),
        (False, None, None, True),
    ]
    df = spark.createDataFrame(
        rows, "is_training boolean, kind string, size double, hit boolean"
    )
    model = Regression("binomial", "hit", ["kind"], ["size"])

    scored_df = model.fit_and_score(df, str(tmp_path / "first"), "chance").drop("hit")
    flipped_df = df.withColumn("hit", F.col("hit") == F.col("is_training"))
    assert_same_rows(
        model.fit_and_score(flipped_df, str(tmp_path / "second"), "chance").drop("hit"),
        scored_df,
    )
    predictions = to_sorted_rows(scored_df.select("kind", "size", "chance").distinct())
    assert len(predictions) == 4 and all(
        0 < probability < 1 for _, _, probability in predictions
    )
    assert {
        kind: probability for kind, size, probability in predictions if size == 1
    } == pytest.approx(rates, abs=0.04)


def test_regression_fits_all_levels_of_high_cardinality_feature(spark, tmp_path):
    def make_training_df(num_levels: int):
        return spark.range(num_levels).selectExpr(
            "string(id) AS kind", "1d + id % 7 AS cost", "1d * 1e4 AS weight"
        )

    model = Regression("gamma", "cost", ["kind"], weight="weight")
    model.fit(make_training_df(600), str(tmp_path / "wide"))
    scored_df = model.score(
        make_training_df(600), str(tmp_path / "wide"), "estimate"
    ).toPandas()
    assert list(scored_df.estimate) == pytest.approx(list(scored_df.cost), rel=0.01)
    with pytest.raises(ValueError, match="coefficients"):
        model.fit(
            make_training_df(regression.MAX_SOLVER_FEATURES + 1),
            str(tmp_path / "too wide"),
        )


def test_auc_counts_ties_as_half(spark):
    rows = [
        ("a", True, 0.9),
        ("a", True, 0.5),
        ("a", False, 0.5),
        ("a", False, 0.1),
        (None, True, 0.5),
    ]
    rows += [("close", True, 0.5 + 1e-12), ("close", False, 0.5)]
    scored_df = spark.createDataFrame(rows, "group string, hit boolean, chance double")
    assert_same_rows(
        evaluate_probabilities(scored_df, ["group"], "hit", "chance"),
        [
            ("a", 4, 0.5, 0.5, 0.13, 0.875),
            (None, 1, 1.0, 0.5, 0.25, None),
            ("close", 2, 0.5, 0.5, 0.25, 1.0),
        ],
    )


def test_anomalies_are_scored_within_claim_type(spark):
    amounts = {"GLASS": 300.0, "THEFT": 20_000.0}
    rows = [
        (f"{claim_type}{n}", "P1", claim_type, amount, amount, float(n % 3))
        for claim_type, amount in amounts.items()
        for n in range(99)
    ]
    rows += [
        ("planted", "P1", "GLASS ", 20_000.0, 20_000.0, 0.0),
        ("unknown", None, None, None, math.nan, None),
    ]
    schema = "claim_id string, policy_id string, claim_type string, claim_amount double, large double, late double"
    ranked = (
        anomalies.rank_anomalies(spark.createDataFrame(rows, schema))
        .orderBy("anomaly_rank")
        .collect()
    )
    assert [row.anomaly_rank for row in ranked] == list(range(1, 201))
    assert (ranked[0].claim_id, ranked[0].main_reason) == ("planted", "large")
    assert ranked[0].anomaly_score == pytest.approx(math.log(100))
    assert (ranked[-1].claim_id, ranked[-1].anomaly_score) == ("unknown", 0)
