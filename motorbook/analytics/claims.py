"""Claims handling reports: settlement times, backlog, large losses, limit breaches and audit samples."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorbook.functions import rules
from motorbook.functions.common import (
    bucketize,
    positive_or_null,
    month_start,
    zero_if_null,
    all_not_null,
)
from motorbook.layers.gold import compute_monthly_settlement_lag
from motorbook.operators.joins import skew_join, as_of_join
from motorbook.operators.ordered import top_per_group, with_position
from motorbook.operators.quantiles import MEDIAN
from motorbook.session import materialize

AGE_BUCKET_UPPER_BOUNDS = {"0-30": 30, "31-60": 60, "61-365": 365}
OLDEST_AGE_BUCKET = "366+"
# Floating-point sums are inexact, so a breach must exceed the limit by more than half a cent.
BREACH_TOLERANCE = 0.005
# A day is a surge if its claim count exceeds the trailing baseline mean by more than the standard deviation threshold.
SURGE_BASELINE_DAYS = 28
SURGE_STDDEV_THRESHOLD = 5


def join_policy_columns(
    claims: DataFrame, latest_policies: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join the given policy columns onto claims. By default, claims with no matching policy are dropped."""
    return skew_join(
        claims, latest_policies.select("policy_id", *columns), ["policy_id"], how
    )


def compute_settlement_lag(claim_facts: DataFrame) -> DataFrame:
    """Summarize days from filing to last payment by filing month, for closed and reopened claims."""
    quantiles = {
        "median_processing_days": MEDIAN,
        "p90_processing_days": Fraction(9, 10),
    }
    return compute_monthly_settlement_lag(
        claim_facts.filter(F.col("status").isin("CLOSED", "REOPENED")), quantiles
    )


def join_policyholder_at_incident(
    latest_claims: DataFrame, latest_policies: DataFrame, customer_dim: DataFrame
) -> DataFrame:
    """Join each claim to the policyholder version that was valid at the start of the incident date."""
    claims = join_policy_columns(latest_claims, latest_policies, "customer_id")
    first_valid_day = F.date_add(
        (F.col("valid_from") - F.expr("INTERVAL 1 MICROSECOND")).cast("date"), 1
    )
    # Versions superseded before their first midnight can't match; dropping them leaves at most one per customer and day.
    versions = (
        customer_dim.withColumn("first_day", first_valid_day)
        .filter(F.isnull("valid_to") | (F.col("valid_to") > F.col("first_day")))
        .select(
            "customer_id",
            "first_day",
            "valid_from",
            "state",
            "credit_score",
            "occupation_clean",
            "is_current",
        )
    )
    incidents = claims.select("claim_id", "policy_id", "customer_id", "incident_date")
    return as_of_join(
        incidents, "incident_date", versions, "first_day", ["customer_id"]
    )


def summarize_backlog_by_age(claim_facts: DataFrame, as_of: date) -> DataFrame:
    """Summarize open and reopened claims by type, status and age bucket, with paid and outstanding amounts."""
    age_days = F.datediff(F.lit(as_of), "filed_date")
    outstanding = positive_or_null(F.col("claim_amount") - F.col("total_amount_paid"))
    return (
        claim_facts.filter(rules.is_reserved() & (age_days >= 0))
        .groupBy(
            "claim_type",
            "status",
            bucketize(age_days, AGE_BUCKET_UPPER_BOUNDS, OLDEST_AGE_BUCKET).alias(
                "age_band"
            ),
        )
        .agg(
            F.count("*").alias("claim_count"),
            F.max(age_days).alias("oldest_days"),
            F.sum("total_amount_paid").alias("total_paid"),
            zero_if_null(F.sum(outstanding)).alias("outstanding"),
        )
    )


def find_limit_breaches(
    latest_claims: DataFrame, latest_policies: DataFrame, payouts: DataFrame
) -> DataFrame:
    """Find claims whose cumulative payments exceeded the policy's coverage limit, with the first breach date.

    Payments are pre-aggregated by day, so each claim's window partition has at most one row per date.
    """
    daily_payments = (
        payouts.filter(all_not_null("claim_id", "payment_date", "amount_paid"))
        .groupBy("claim_id", "payment_date")
        .agg(F.sum("amount_paid").alias("paid"))
    )
    running_totals = daily_payments.withColumn(
        "so_far",
        F.sum("paid").over(Window.partitionBy("claim_id").orderBy("payment_date")),
    )
    claim_limits = join_policy_columns(
        latest_claims,
        latest_policies.filter(F.col("coverage_limit") > 0),
        "coverage_limit",
    )
    over_limit_date = F.when(
        F.col("so_far") > F.col("coverage_limit") + BREACH_TOLERANCE,
        F.col("payment_date"),
    )
    return (
        running_totals.join(claim_limits, "claim_id")
        .groupBy("claim_id", "policy_id", "coverage_limit")
        .agg(
            F.min(over_limit_date).alias("breach_date"),
            F.min_by("so_far", over_limit_date).alias("paid_at_breach"),
            F.max_by("so_far", "payment_date").alias("total_paid"),
        )
        .filter(all_not_null("breach_date"))
    )


def get_largest_claims(
    latest_claims: DataFrame, latest_policies: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the largest covered claims per incident month and policy type, with their share of the group total."""
    group_keys = ["incident_month", "policy_type"]
    covered_claims = (
        join_policy_columns(
            latest_claims, latest_policies, "policy_type", "start_date", "end_date"
        )
        .filter((F.col("claim_amount") > 0) & rules.is_covered())
        .select(
            month_start("incident_date").alias(group_keys[0]),
            "policy_type",
            "claim_id",
            "policy_id",
            "claim_amount",
        )
    )
    top_claims = top_per_group(
        covered_claims, group_keys, [F.desc("claim_amount"), F.asc("claim_id")], top_n
    )
    group_totals = covered_claims.groupBy(*group_keys).agg(
        F.sum("claim_amount").alias("total")
    )
    share = (F.col("claim_amount") / F.col("total")).alias("share_of_group")
    joined = skew_join(top_claims, group_totals, group_keys, match_nulls=True)
    return joined.select(
        *group_keys, "position", "claim_id", "policy_id", "claim_amount", share
    )


def detect_surge_days(latest_claims: DataFrame) -> DataFrame:
    """Detect days on which a claim type's count spiked above its trailing baseline, e.g. after a storm.

    Counts of independent incidents are roughly Poisson, with a standard deviation of sqrt(mean); adding 1 to the
    variance avoids flagging a few claims of a rare type. The mean uses only baseline days with a claim of any type,
    since other days may be gaps in the data. Days with less than a full baseline period of history are skipped.
    """
    daily_claims = (
        latest_claims.filter(all_not_null("incident_date"))
        .groupBy(F.trim("claim_type").alias("claim_type"), "incident_date")
        .agg(
            F.count("*").alias("claim_count"),
            zero_if_null(F.sum(positive_or_null("claim_amount"))).alias(
                "claimed_amount"
            ),
        )
    )
    daily_claims = materialize(daily_claims)
    epoch_day = F.unix_date("incident_date")
    # At most one row per date, so the single-partition windows below stay small.
    calendar = daily_claims.select("incident_date", F.lit(0).alias("book")).distinct()
    baseline_coverage = calendar.select(
        "incident_date",
        F.count("*")
        .over(
            Window.partitionBy("book")
            .orderBy(epoch_day)
            .rangeBetween(-SURGE_BASELINE_DAYS, -1)
        )
        .alias("days"),
        (epoch_day - F.min(epoch_day).over(Window.partitionBy("book"))).alias(
            "history"
        ),
    )
    baseline_window = (
        Window.partitionBy("claim_type")
        .orderBy(epoch_day)
        .rangeBetween(-SURGE_BASELINE_DAYS, -1)
    )
    baseline_mean = F.try_divide(
        zero_if_null(F.sum("claim_count").over(baseline_window)), "days"
    )
    z_score = (F.col("claim_count") - baseline_mean) / F.sqrt(baseline_mean + 1)
    scored = skew_join(daily_claims, baseline_coverage, ["incident_date"]).withColumns(
        {"usual_count": baseline_mean, "deviations": z_score}
    )
    is_surge = (F.col("history") >= SURGE_BASELINE_DAYS) & (
        F.col("deviations") > SURGE_STDDEV_THRESHOLD
    )
    return scored.filter(is_surge).drop("days", "history")


def sample_claims_for_audit(
    latest_claims: DataFrame, sampling_interval: int = 20, seed: int = 0
) -> DataFrame:
    """Take a stratified sample of exactly `ceil(stratum_size / sampling_interval)` claims per claim type and status.

    Claims are ordered by a seeded hash of their id, so the sample is deterministic. `weight` is the sampling
    weight for extrapolating from a sampled claim to its stratum.
    """
    strata = ["claim_type", "status"]
    sample_hash = F.xxhash64(F.lit(seed), "claim_id").alias("lot")
    hashed_claims = latest_claims.select(
        "claim_id", *strata, "claim_amount", sample_hash
    )
    ranked_claims = with_position(
        hashed_claims, strata, ["lot", "claim_id"], slice_by=F.shiftright("lot", 52)
    )
    stratum_size = F.col("group_size")
    sample_size = F.ceil(stratum_size / sampling_interval)
    return ranked_claims.filter(F.col("position") <= sample_size).select(
        "claim_id",
        *strata,
        "claim_amount",
        stratum_size.alias("stratum_size"),
        (stratum_size / sample_size).alias("weight")
    )
