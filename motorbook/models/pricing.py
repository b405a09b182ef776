"""Policy-level models for rating factors, claim propensity and fair premiums."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorbook.analytics.claims import join_policy_columns
from motorbook.analytics.finance import OPEN_ENDED_TERM_DAYS
from motorbook.functions import rules
from motorbook.functions.common import (
    positive_or_null,
    is_finite,
    zero_if_null,
    all_not_null,
)
from motorbook.layers.rollups import (
    aggregate_driving_totals,
    payout_rollup,
    with_risk_columns,
)
from motorbook.layers.silver import get_current_customers
from motorbook.models.regression import Regression
from motorbook.operators.balancing import fit_rating_factors
from motorbook.operators.joins import skew_join
from motorbook.session import materialize

RATING_FACTORS = {
    "policy_type": "type_factor",
    "risk_category": "risk_factor",
    "state": "state_factor",
}
DAYS_PER_YEAR = 365

PROPENSITY_MODEL = Regression(
    "binomial", "has_claim", ["policy_type"], ["log_years", "credit", "log_risk"]
)
FREQUENCY_MODEL = Regression(
    "poisson",
    "claims_per_year",
    ["policy_type"],
    ["credit", "log_risk"],
    weight="years",
)
COST_MODEL = Regression("gamma", "cost_per_claim", ["policy_type"], weight="claims")


def rating_relativities(policy_facts: DataFrame, claims: DataFrame) -> DataFrame:
    """Fit multiplicative claim frequency factors for policy type, risk category and state."""
    policy_claim_counts = skew_join(
        policy_facts,
        claims.groupBy("policy_id").agg(F.count("*").alias("_claims")),
        ["policy_id"],
    )
    rating_cells = policy_claim_counts.groupBy(*RATING_FACTORS).agg(
        F.count("*").alias("policy_count"),
        zero_if_null(F.sum("_claims")).alias("claim_count"),
    )
    return fit_rating_factors(
        rating_cells, RATING_FACTORS, "policy_count", "claim_count", "fitted_claims"
    )


def policy_features(
    latest_policies: DataFrame,
    customer_dim: DataFrame,
    readings: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build risk columns and model features for policies with a valid term.

    `years` is the exposure up to the as-of date, or null if coverage hasn't started. A risk score of 0 usually means
    there is no telematics device, so it is treated as missing rather than as perfect driving.
    """
    valid_policies = latest_policies.filter(rules.has_valid_term())
    scored_policies = with_risk_columns(
        valid_policies.join(aggregate_driving_totals(readings), "policy_id", "left")
    )
    credit_scores = (
        get_current_customers(customer_dim)
        .groupBy("customer_id")
        .agg(F.max("credit_score").alias("credit_score"))
    )
    exposure_years = (
        positive_or_null(
            F.datediff(F.least("end_date", F.lit(as_of)), "start_date") + 1
        )
        / DAYS_PER_YEAR
    )
    return skew_join(scored_policies, credit_scores, ["customer_id"]).withColumns(
        {
            "policy_type": F.trim("policy_type"),
            "years": exposure_years,
            "log_years": F.log(exposure_years),
            "credit": (F.col("credit_score") - sum(rules.CREDIT_SCORE_RANGE) / 2) / 100,
            "log_risk": F.log1p(positive_or_null("risk_score")),
        }
    )


def claim_propensity(
    features: DataFrame, claims: DataFrame, train_before: date, model_dir: str
) -> DataFrame:
    """Predict the claim probability of each policy with exposure, training on those started before `train_before`."""
    claim_flags = (
        claims.select("policy_id").distinct().withColumn("has_claim", F.lit(True))
    )
    model_input = (
        features.filter(all_not_null("years"))
        .join(claim_flags, "policy_id", "left")
        .select(
            "policy_id",
            (F.col("start_date") < train_before).alias("is_training"),
            all_not_null("has_claim").alias("has_claim"),
            *PROPENSITY_MODEL.categories,
            *PROPENSITY_MODEL.numbers,
        )
    )
    predictions = PROPENSITY_MODEL.fit_and_score(
        model_input, model_dir, "claim_probability"
    )
    return predictions.drop(*PROPENSITY_MODEL.categories, *PROPENSITY_MODEL.numbers)


def claim_costs(
    latest_policies: DataFrame,
    latest_claims: DataFrame,
    payouts: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return the count (`claims`) and total `cost` of each policy's covered claims that have a positive cost.

    Denied claims are excluded. A claim's cost is the greater of its claimed and paid amounts, capped at the
    coverage limit.
    """
    claims = join_policy_columns(
        latest_claims, latest_policies, "start_date", "end_date", "coverage_limit"
    )
    payable_claims = claims.filter(
        rules.is_covered() & ~rules.is_denied() & (F.col("incident_date") <= as_of)
    )
    incurred = F.greatest("claim_amount", "total_amount_paid")
    return (
        payable_claims.join(payout_rollup(payouts), "claim_id", "left")
        .filter((incurred > 0) & is_finite(incurred))
        .groupBy("policy_id")
        .agg(
            F.count("*").alias("claims"),
            F.sum(F.least(incurred, positive_or_null("coverage_limit"))).alias("cost"),
        )
    )


def expected_costs(
    features: DataFrame, costs: DataFrame, train_before: date, model_dir: str
) -> DataFrame:
    """Add `expected_annual_cost`, the product of predicted annual claim frequency (Poisson) and severity (gamma)."""
    df = materialize(
        features.join(costs, "policy_id", "left").withColumns(
            {
                "is_training": all_not_null("years")
                & (F.col("start_date") < train_before),
                "claims_per_year": zero_if_null("claims") / F.col("years"),
                "cost_per_claim": F.col("cost") / F.col("claims"),
            }
        )
    )
    train_df = df.filter("is_training")
    FREQUENCY_MODEL.fit(train_df, f"{model_dir}/frequency")
    COST_MODEL.fit(train_df.filter(all_not_null("claims")), f"{model_dir}/cost")
    predictions = COST_MODEL.score(
        FREQUENCY_MODEL.score(df, f"{model_dir}/frequency", "frequency"),
        f"{model_dir}/cost",
        "severity",
    )
    return predictions.withColumn(
        "expected_annual_cost", F.col("frequency") * F.col("severity")
    )


def fair_premiums(predictions: DataFrame, as_of: date) -> DataFrame:
    """Compute each active policy's fair premium, alongside the fixed midpoint used by the leakage report.

    The fair premium is the term's expected cost times a portfolio-wide loading factor, calibrated so that the total
    premium of priced policies is unchanged. Open-ended terms and terms longer than a year are billed annually.
    """
    premium = F.when(is_finite("premium_amount"), positive_or_null("premium_amount"))
    billed_days = F.least(
        F.datediff("end_date", "start_date") + 1, F.lit(OPEN_ENDED_TERM_DAYS)
    )
    active_policies = predictions.filter(rules.is_active(as_of)).select(
        "policy_id",
        "customer_id",
        "policy_type",
        "risk_category",
        premium.alias("premium_amount"),
        rules.premium_midpoint("risk_category").alias("expected_premium_midpoint"),
        (F.col("expected_annual_cost") * billed_days / DAYS_PER_YEAR).alias(
            "expected_claim_cost"
        ),
    )
    priced_policies = active_policies.filter(all_not_null("premium_amount"))
    loading_factor = (
        priced_policies.agg(
            F.sum("premium_amount") / F.sum("expected_claim_cost")
        ).first()[0]
        or 1.0
    )
    fair_premium = F.col("expected_claim_cost") * loading_factor
    shortfall = fair_premium - F.col("premium_amount")
    return active_policies.withColumns(
        {
            "fair_premium": fair_premium,
            "premium_leakage_amount": shortfall,
            "recommendation": rules.recommendation(shortfall),
        }
    )
