"""Risk score analysis: stability over time, predictive lift and credibility weighting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorbook.analytics.driving import TRIP_GAP_MINUTES
from motorbook.functions import rules
from motorbook.functions.common import month_start, zero_if_null, ratio_or_zero
from motorbook.layers.bronze import filter_valid_readings
from motorbook.layers.rollups import (
    aggregate_driving_totals,
    compute_policy_risk,
    with_risk_columns,
)
from motorbook.operators.ordered import with_position
from motorbook.quality.suspects import max_plausible_miles
from motorbook.session import materialize
from motorbook.sources.feeds import TELEMATICS

# Mileage at which a policy's own score and the portfolio average are weighted equally.
HALF_CREDIBILITY_MILES = 100


def compute_risk_migration(readings: DataFrame) -> DataFrame:
    """Count month-over-month policy transitions between risk categories, scoring each month independently."""
    valid_readings = filter_valid_readings(readings).withColumn(
        "risk_month", month_start("timestamp")
    )
    monthly_scores = with_risk_columns(
        aggregate_driving_totals(valid_readings, ["policy_id", "risk_month"])
    )
    policy_window = Window.partitionBy("policy_id").orderBy("risk_month")
    is_consecutive = F.add_months(F.lag("risk_month").over(policy_window), 1) == F.col(
        "risk_month"
    )
    transitions = monthly_scores.select(
        "risk_month",
        F.when(is_consecutive, F.lag("risk_category").over(policy_window))
        .otherwise("NONE")
        .alias("from_category"),
        F.col("risk_category").alias("to_category"),
    )
    return transitions.groupBy(*transitions.columns).agg(
        F.count("*").alias("policy_count")
    )


def compute_risk_score_lift(
    latest_policies: DataFrame, latest_claims: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute claim frequency per risk score decile and its lift over all policies with positive mileage."""
    scored_policies = compute_policy_risk(readings).join(
        latest_policies, "policy_id", "left_semi"
    )
    driven_policies = scored_policies.filter(F.col("total_miles_driven") > 0)
    policy_claim_counts = driven_policies.join(
        latest_claims.groupBy("policy_id").count(), "policy_id", "left"
    )
    ranked = with_position(
        policy_claim_counts.select("policy_id", "risk_score", "count"),
        [],
        ["risk_score", "policy_id"],
    )
    decile = (
        (F.expr("10 * (position - 1) DIV group_size") + 1).cast("int").alias("decile")
    )
    deciles = ranked.groupBy("group_size", decile).agg(
        F.count("*").alias("policy_count"),
        F.min("risk_score").alias("min_score"),
        F.max("risk_score").alias("max_score"),
        zero_if_null(F.sum("count")).alias("claim_count"),
    )
    rate = ratio_or_zero("claim_count", "policy_count", 1000)
    overall_rate = (
        F.sum("claim_count").over(Window.partitionBy("group_size"))
        / F.col("group_size")
        * 1000
    )
    decile_lift = deciles.withColumns(
        {"claims_per_1000_policies": rate, "lift": ratio_or_zero(rate, overall_rate)}
    )
    return decile_lift.drop("group_size")


def aggregate_plausible_driving(
    readings: DataFrame, gap_minutes: int = TRIP_GAP_MINUTES
) -> DataFrame:
    """Sum `plausible_miles` and `harsh_events` per policy over valid intervals between consecutive readings.

    An interval is valid if it lasts at most `gap_minutes` and its odometer delta is non-negative and achievable at
    the maximum plausible speed. Harsh events come from the reading that ends the interval. Readings are deduplicated,
    then partitioned by policy and time bucket, with each bucket overlapping the previous one by `gap_minutes`.
    """
    gap_micros = gap_minutes * 60_000_000
    micros = F.col("micros")
    bucket_width = 8 * gap_micros
    distinct_readings = (
        filter_valid_readings(readings)
        .filter(F.col("mileage") >= 0)
        .select(*TELEMATICS.fields)
        .distinct()
    )
    grouped_readings = distinct_readings.groupBy(
        "policy_id", F.unix_micros("timestamp").alias("micros"), "mileage"
    )
    buckets = F.explode(
        F.sequence(
            F.floor(micros / bucket_width),
            F.floor((micros + gap_micros) / bucket_width),
        )
    )
    bucket_window = Window.partitionBy("policy_id", "slice").orderBy(micros, "mileage")
    miles, elapsed = (
        F.col(name) - F.lag(name).over(bucket_window) for name in ("mileage", "micros")
    )
    return (
        grouped_readings.agg(*rules.harsh_event_counts())
        .withColumn("slice", buckets)
        .withColumns(
            {
                "miles": miles,
                "counts": (elapsed <= gap_micros)
                & miles.between(0, max_plausible_miles(elapsed)),
            }
        )
        .filter(F.col("counts") & (F.col("slice") == F.floor(micros / bucket_width)))
        .groupBy("policy_id")
        .agg(
            F.sum(F.col("hard_braking_count") + F.col("speeding_events_count")).alias(
                "harsh_events"
            ),
            F.sum("miles").alias("plausible_miles"),
        )
    )


def compute_credibility_weighted_scores(
    readings: DataFrame, half_credibility_miles: float = HALF_CREDIBILITY_MILES
) -> DataFrame:
    """Return each policy's raw risk score and a score robust to odometer errors, clock errors and short histories.

    The raw score divides by the odometer range, so a dropped decimal point makes any driving look safe, while one
    event in a few miles looks reckless. The weighted score uses only the totals from `aggregate_plausible_driving`
    and shrinks toward the portfolio average when plausible mileage is low (Buhlmann credibility).
    """
    events = F.col("harsh_events")
    miles = F.col("plausible_miles")
    raw_scores = compute_policy_risk(readings).select(
        "policy_id", "risk_score", "risk_category"
    )
    joined = raw_scores.join(aggregate_plausible_driving(readings), "policy_id", "left")
    policies = materialize(
        joined.withColumns(
            {
                "harsh_events": zero_if_null(events),
                "plausible_miles": zero_if_null(miles),
            }
        )
    )
    portfolio_score = (
        policies.filter(miles > 0)
        .agg(rules.risk_score(F.sum(events), F.sum(miles)))
        .first()[0]
    )
    credibility = miles / (miles + half_credibility_miles)
    score = (
        credibility * rules.risk_score(events, miles)
        + (1 - credibility) * portfolio_score
    )
    return policies.withColumns(
        {
            "credibility": credibility,
            "credible_score": score,
            "credible_category": rules.risk_category(score),
        }
    )
