"""Claim-level models for severity and reopening probability."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorbook.analytics.claims import join_policy_columns
from motorbook.functions.common import (
    positive_or_null,
    is_finite,
    all_not_null,
    non_negative_or_null,
)
from motorbook.functions.rules import is_settled, lifecycle_status
from motorbook.layers.rollups import payout_rollup
from motorbook.models.regression import Regression

SEVERITY_MODEL = Regression("gamma", "claim_amount", ["claim_type", "policy_type"])
REOPENING_MODEL = Regression(
    "binomial", "reopened", ["claim_type"], ["log_amount", "log_filing_delay"]
)


def predict_severity(
    latest_claims: DataFrame,
    latest_policies: DataFrame,
    train_before: date,
    model_dir: str,
) -> DataFrame:
    """Predict each claim's amount from its claim type and policy type, for use as an initial reserve."""
    valid_claims = latest_claims.filter(
        all_not_null("filed_date")
        & is_finite("claim_amount")
        & (F.col("claim_amount") > 0)
    )
    model_input = join_policy_columns(
        valid_claims, latest_policies, "policy_type", how="left"
    ).select(
        "claim_id",
        (F.col("filed_date") < train_before).alias("is_training"),
        "claim_amount",
        *[F.trim(name).alias(name) for name in SEVERITY_MODEL.categories],
    )
    return SEVERITY_MODEL.fit_and_score(model_input, model_dir, "expected_amount").drop(
        *SEVERITY_MODEL.categories
    )


def predict_reopening(
    latest_claims: DataFrame, payouts: DataFrame, train_before: date, model_dir: str
) -> DataFrame:
    """Predict each closed claim's probability of a payment after its filing date, using features known at filing."""
    closed_claims = latest_claims.filter(is_settled() & all_not_null("filed_date"))
    model_input = closed_claims.join(payout_rollup(payouts), "claim_id", "left").select(
        "claim_id",
        (F.col("filed_date") < train_before).alias("is_training"),
        (lifecycle_status() == "REOPENED").alias("reopened"),
        F.trim("claim_type").alias("claim_type"),
        F.log(positive_or_null("claim_amount")).alias("log_amount"),
        F.log1p(non_negative_or_null(F.datediff("filed_date", "incident_date"))).alias(
            "log_filing_delay"
        ),
    )
    predictions = REOPENING_MODEL.fit_and_score(
        model_input, model_dir, "reopen_probability"
    )
    return predictions.drop(*REOPENING_MODEL.categories, *REOPENING_MODEL.numbers)
