"""Per-key aggregates of the feeds. Each can be merged incrementally with the aggregate of a later batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorbook.functions.common import zero_if_null, all_not_null
from motorbook.functions.rules import harsh_event_counts, risk_category, risk_score
from motorbook.operators.dedup import keep_latest
from motorbook.sources.feeds import CLAIMS, POLICIES

RISK_COLUMNS = (
    "total_miles_driven",
    "hard_braking_count",
    "speeding_events_count",
    "risk_score",
    "risk_category",
)


def latest_policies(policies: DataFrame) -> DataFrame:
    """Return the most recently landed record for each policy ID, without merging fields across records."""
    return keep_latest(
        policies.filter(all_not_null("policy_id")),
        ["policy_id"],
        "landed_at",
        POLICIES.attributes,
    )


def latest_claims(claims: DataFrame) -> DataFrame:
    """Return the most recently landed record for each claim ID, with the time the claim was first seen.

    Fields are not merged across records. The input may combine rows from a previous result with new records.
    """
    first_seen = F.coalesce(
        *[name for name in ("first_landed_at", "landed_at") if name in claims.columns]
    )
    return keep_latest(
        claims.filter(all_not_null("claim_id")),
        ["claim_id"],
        "landed_at",
        CLAIMS.attributes,
        {"first_landed_at": F.min(first_seen)},
    )


def payout_rollup(payouts: DataFrame) -> DataFrame:
    """Compute the payment count, total and date range per claim ID, including IDs with no matching claim."""
    return payouts.groupBy("claim_id").agg(
        F.count("*").alias("payment_count"),
        F.sum("amount_paid").alias("total_amount_paid"),
        F.min("payment_date").alias("first_payment_date"),
        F.max("payment_date").alias("last_payment_date"),
    )


def merge_payout_rollups(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from `payout_rollup` into one row per claim."""
    return totals.groupBy("claim_id").agg(
        F.sum("payment_count").alias("payment_count"),
        F.sum("total_amount_paid").alias("total_amount_paid"),
        F.min("first_payment_date").alias("first_payment_date"),
        F.max("last_payment_date").alias("last_payment_date"),
    )


def aggregate_driving_totals(
    readings: DataFrame, keys: Sequence[str] = ("policy_id",)
) -> DataFrame:
    """Aggregate readings into the risk score inputs: mileage range and harsh event counts."""
    mileage_bounds = [
        F.min("mileage").alias("least_mileage"),
        F.max("mileage").alias("greatest_mileage"),
    ]
    return (
        readings.filter(all_not_null("policy_id"))
        .groupBy(*keys)
        .agg(*mileage_bounds, *harsh_event_counts())
    )


def merge_driving_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from `aggregate_driving_totals` into one row per policy."""
    return totals.groupBy("policy_id").agg(
        F.min("least_mileage").alias("least_mileage"),
        F.max("greatest_mileage").alias("greatest_mileage"),
        F.sum("hard_braking_count").alias("hard_braking_count"),
        F.sum("speeding_events_count").alias("speeding_events_count"),
    )


def with_risk_columns(totals: DataFrame) -> DataFrame:
    """Derive the `RISK_COLUMNS` from driving totals. Null totals (e.g. after an outer join) mean no readings."""
    braking_count = zero_if_null("hard_braking_count")
    speeding_count = zero_if_null("speeding_events_count")
    miles = F.col("greatest_mileage") - F.col("least_mileage")
    score = risk_score(braking_count + speeding_count, miles)
    return totals.withColumns(
        dict(
            zip(
                RISK_COLUMNS,
                (miles, braking_count, speeding_count, score, risk_category(score)),
            )
        )
    )


def compute_policy_risk(readings: DataFrame) -> DataFrame:
    """Compute the `RISK_COLUMNS` for each policy ID that has readings."""
    return with_risk_columns(aggregate_driving_totals(readings)).select(
        "policy_id", *RISK_COLUMNS
    )
