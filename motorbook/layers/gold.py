"""Gold layer: the four key performance indicators."""

from collections.abc import Mapping
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorbook.functions import rules
from motorbook.functions.common import (
    ColumnOrName,
    all_not_null,
    ratio_or_zero,
    sum_where,
)
from motorbook.layers.silver import get_current_customers
from motorbook.operators.frames import fill_zeros, union_all
from motorbook.operators.joins import semi_join, skew_join
from motorbook.operators.quantiles import (
    DEFAULT_RANK_ERROR,
    LOWER_QUARTILE,
    MEDIAN,
    aggregate_with_quantile,
    rank_histogram,
    exact_quantile,
)
from motorbook.session import materialize

MONTHLY_AMOUNT_COLUMNS = (
    "total_premiums_collected",
    "total_claims_paid",
    "claims_reserved",
)


def _truncate_to_month(date_column: ColumnOrName) -> Column:
    return F.trunc(date_column, "month").cast("timestamp").alias("month")


def aggregate_monthly_amounts(
    policy_facts: DataFrame, claim_facts: DataFrame
) -> DataFrame:
    """Sum `MONTHLY_AMOUNT_COLUMNS` for each month with bookings. An amount is null if nothing was booked to it.

    Premiums are booked on the policy start date, settled claims on the last payment date, and reserves on the
    filing date. All bookings share one aggregation, so each fact table is scanned once.
    """
    premiums = policy_facts.select(
        _truncate_to_month("start_date"),
        F.col("premium_amount").alias("total_premiums_collected"),
    )
    claims = claim_facts.select(
        _truncate_to_month(
            F.when(rules.is_settled(), F.col("last_payment_date")).otherwise(
                F.col("filed_date")
            )
        ),
        F.when(rules.is_settled(), F.col("total_amount_paid")).alias(
            "total_claims_paid"
        ),
        F.when(rules.is_reserved(), F.col("claim_amount")).alias("claims_reserved"),
    )
    monthly_totals = (
        union_all([premiums, claims])
        .groupBy("month")
        .agg(*[F.sum(name).alias(name) for name in MONTHLY_AMOUNT_COLUMNS])
    )
    return monthly_totals.filter(
        all_not_null("month", F.coalesce(*MONTHLY_AMOUNT_COLUMNS))
    )


def kpi_loss_ratio(policy_facts: DataFrame, claim_facts: DataFrame) -> DataFrame:
    """Compute (paid + reserved claims) / premiums for each month in which a policy with a premium started."""
    monthly_totals = aggregate_monthly_amounts(policy_facts, claim_facts).filter(
        all_not_null("total_premiums_collected")
    )
    losses = F.col("total_claims_paid") + F.col("claims_reserved")
    return fill_zeros(monthly_totals, MONTHLY_AMOUNT_COLUMNS).withColumns(
        rules.loss_ratio_columns(losses, "total_premiums_collected")
    )


def compute_monthly_settlement_lag(
    claim_facts: DataFrame, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Summarize the days from filing to last payment by filing month.

    Returns the count, mean, exact quantiles and the numbers of prompt and slow claims. All metrics are computed
    from a histogram of whole days, whose size is bounded by the date range.
    """
    days, claim_count = F.col("days"), F.col("count")
    histogram = (
        claim_facts.select(
            _truncate_to_month("filed_date"),
            F.datediff("last_payment_date", "filed_date").alias("days"),
        )
        .filter(days >= 0)
        .groupBy("month", "days")
        .count()
    )
    ranked = rank_histogram(histogram, ["month"], "days", claim_count)
    return ranked.groupBy("month").agg(
        F.sum(claim_count).alias("total_claims_processed"),
        (F.sum(days * claim_count) / F.sum(claim_count)).alias("avg_processing_days"),
        *[
            exact_quantile("days", fraction).alias(name)
            for name, fraction in quantiles.items()
        ],
        sum_where(days <= rules.PROMPT_SETTLEMENT_DAYS, claim_count).alias(
            "claims_processed_within_30_days"
        ),
        sum_where(days > rules.SLOW_SETTLEMENT_DAYS, claim_count).alias(
            "claims_processed_over_60_days"
        ),
    )


def kpi_claim_processing_lag(claim_facts: DataFrame) -> DataFrame:
    """Compute the monthly processing lag of closed claims.

    A claim paid after its filing date counts as reopened, so every lag here is 0 and only the count is
    meaningful. `analytics.claims.compute_settlement_lag` includes reopened claims.
    """
    return compute_monthly_settlement_lag(
        claim_facts.filter(rules.is_settled()), {"median_processing_days": MEDIAN}
    )


def compute_premium_quartiles(
    policies: DataFrame, percentile_error: float = DEFAULT_RANK_ERROR
) -> DataFrame:
    """Compute the 25th percentile premium per policy type. Null types form their own group."""
    return aggregate_with_quantile(
        policies,
        ["policy_type"],
        "premium_amount",
        LOWER_QUARTILE,
        "premium_25th_percentile",
        percentile_error,
    )


def kpi_premium_leakage_analysis(
    policy_facts: DataFrame,
    dimension: DataFrame,
    as_of: date | None = None,
    percentile_error: float = DEFAULT_RANK_ERROR,
    only: DataFrame | None = None,
) -> DataFrame:
    """Return active high-risk policies priced below the premium floor or in the bottom quartile for their type.

    Each fact row counts once per current version of its policyholder. `as_of` defaults to today. `only` optionally
    restricts the `policy_id`s to evaluate; it does not affect the quartiles.
    """
    current_customers = get_current_customers(dimension).select("customer_id")
    matched_policies = skew_join(
        policy_facts.filter(rules.is_active(as_of)),
        current_customers,
        ["customer_id"],
        "inner",
    )
    # Materialize so the quartiles and the high-risk rows reuse the same join result.
    active_policies = materialize(
        matched_policies.select(
            "policy_id",
            "customer_id",
            "risk_score",
            "risk_category",
            "premium_amount",
            "policy_type",
        )
    )
    high_risk = active_policies.filter(F.col("risk_category") == rules.HIGH_RISK)
    if only is not None:
        high_risk = semi_join(high_risk, only)
    with_quartiles = skew_join(
        high_risk,
        compute_premium_quartiles(active_policies, percentile_error),
        ["policy_type"],
        match_nulls=True,
    )
    premium = F.col("premium_amount")
    midpoint = rules.premium_midpoint("risk_category")
    underpriced = with_quartiles.filter(
        (premium < rules.HIGH_RISK_PREMIUM_FLOOR)
        | (premium <= F.col("premium_25th_percentile"))
    )
    return underpriced.drop("policy_type", "premium_25th_percentile").withColumns(
        {
            "premium_leakage_amount": midpoint - premium,
            "expected_premium_midpoint": midpoint,
            "recommendation": rules.recommendation(midpoint - premium),
        }
    )


def kpi_frequency_severity(
    policy_facts: DataFrame,
    claim_facts: DataFrame,
    percentile_error: float = DEFAULT_RANK_ERROR,
) -> DataFrame:
    """Compute new policy counts and the frequency and severity of covered claims by month and policy type."""
    keys = ["month", "policy_type"]
    policy_counts = (
        policy_facts.filter(all_not_null("start_date", "policy_type"))
        .groupBy(_truncate_to_month("start_date"), "policy_type")
        .agg(F.count_distinct("policy_id").alias("total_policies"))
    )
    incidents = claim_facts.filter("is_valid_claim").select(
        _truncate_to_month("incident_date"), "policy_type", "claim_amount"
    )
    measures = [
        F.count("*").alias("total_claims"),
        F.avg("claim_amount").alias("avg_claim_amount"),
    ]
    severity = aggregate_with_quantile(
        incidents,
        keys,
        "claim_amount",
        MEDIAN,
        "median_claim_amount",
        percentile_error,
        measures,
    )
    metrics = fill_zeros(
        policy_counts.join(severity, keys, "left"), severity.drop(*keys).columns
    )
    return metrics.withColumn(
        "claims_per_1000_policies",
        ratio_or_zero("total_claims", "total_policies", 1000),
    )
