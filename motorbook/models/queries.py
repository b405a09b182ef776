"""Entry points for running the models. `source_dir` is an archive of the feeds or the output of a build.

Each run saves its fitted model to `model_dir`, which must not already exist, or by default to a new scratch directory.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorbook.models import anomalies, claims, evaluation, pricing, segments
from motorbook.operators.frames import union_all
from motorbook.plans.book import YEAR_END, open_book
from motorbook.session import new_scratch_path, run_in_parallel

# Records on or after this date are held out for model evaluation.
HOLDOUT_START_DATE = date(2025, 1, 1)


def _resolve_model_dir(spark: SparkSession, model_dir: str | None) -> str:
    return model_dir or new_scratch_path(spark, "model")


def rating_relativities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit claim frequency factors for policy type, risk category and state, balanced to observed claim counts."""
    book = open_book(spark, source_dir)
    return pricing.rating_relativities(book.policy_facts, book.claims)


def claim_propensity_model(
    spark: SparkSession,
    source_dir: str,
    as_of: date = YEAR_END,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each policy's claim probability from its type, exposure, credit score and driving risk."""
    book = open_book(spark, source_dir)
    features = pricing.policy_features(
        book.latest_policies, book.dimension, book.readings, as_of
    )
    return pricing.claim_propensity(
        features, book.claims, HOLDOUT_START_DATE, _resolve_model_dir(spark, model_dir)
    )


def expected_premium_model(
    spark: SparkSession,
    source_dir: str,
    as_of: date = YEAR_END,
    model_dir: str | None = None,
) -> DataFrame:
    """Estimate a fair premium for each active policy, training on all claims experience up to the as-of date."""
    book = open_book(spark, source_dir)
    features = pricing.policy_features(
        book.latest_policies, book.dimension, book.readings, as_of
    )
    costs = pricing.claim_costs(
        book.latest_policies, book.latest_claims, book.payouts, as_of
    )
    predictions = pricing.expected_costs(
        features, costs, as_of + timedelta(days=1), _resolve_model_dir(spark, model_dir)
    )
    return pricing.fair_premiums(predictions, as_of)


def claim_severity_model(
    spark: SparkSession, source_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each claim's amount from its claim type and policy type."""
    book = open_book(spark, source_dir)
    return claims.predict_severity(
        book.latest_claims,
        book.latest_policies,
        HOLDOUT_START_DATE,
        _resolve_model_dir(spark, model_dir),
    )


def claim_reopen_model(
    spark: SparkSession, source_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each closed claim's probability of reopening, defined as a payment after its filing date."""
    book = open_book(spark, source_dir)
    return claims.predict_reopening(
        book.latest_claims,
        book.payouts,
        HOLDOUT_START_DATE,
        _resolve_model_dir(spark, model_dir),
    )


def model_accuracy_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate the propensity and reopening models on their training and holdout sets."""

    def evaluate(
        model_name: str, predictions: DataFrame, label_col: str, probability_col: str
    ) -> DataFrame:
        tagged_df = predictions.withColumn("model", F.lit(model_name))
        return evaluation.evaluate_probabilities(
            tagged_df, ["model", "is_training"], label_col, probability_col
        )

    reports = run_in_parallel(
        spark,
        lambda: evaluate(
            "propensity",
            claim_propensity_model(spark, source_dir),
            "has_claim",
            "claim_probability",
        ),
        lambda: evaluate(
            "reopening",
            claim_reopen_model(spark, source_dir),
            "reopened",
            "reopen_probability",
        ),
    )
    return union_all(reports)


def driver_segments(
    spark: SparkSession, source_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assign each policy to one of four driving styles based on speed, speeding, hard braking and night driving."""
    features = segments.driving_style_features(open_book(spark, source_dir).readings)
    return segments.segment(features, _resolve_model_dir(spark, model_dir))


def claim_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all claims by anomaly score, based on amount, timing, payments and pre-incident driving."""
    book = open_book(spark, source_dir)
    indicators = anomalies.build_anomaly_indicators(
        book.latest_claims, book.latest_policies, book.payouts, book.readings
    )
    return anomalies.rank_anomalies(indicators)
