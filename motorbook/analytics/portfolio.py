"""Portfolio reports: in-force counts, coverage lapses, renewals, amendments and low-premium policies."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorbook.functions import rules
from motorbook.functions.common import (
    month_start,
    concat_true_condition_names,
    all_not_null,
)
from motorbook.layers.gold import compute_premium_quartiles
from motorbook.operators.dedup import keep_latest
from motorbook.operators.intervals import sessionize_intervals
from motorbook.operators.joins import skew_join
from motorbook.operators.ordered import has_large_group, with_next_value
from motorbook.operators.quantiles import DEFAULT_RANK_ERROR
from motorbook.sources.feeds import POLICIES

INSURED_VEHICLE_KEY = ("customer_id", "vehicle_id")
RENEWAL_GRACE_DAYS = 30
AMENDMENT_COLUMNS = ("premium_amount", "end_date")
# Sentinel epoch day for open-ended terms; 9999-12-31 can't be used because source systems send it as a real date.
_OPEN_END_SENTINEL = 10**9


def compute_active_premium_quartile(
    policy_facts: DataFrame,
    as_of: date | None = None,
    percentile_error: float = DEFAULT_RANK_ERROR,
) -> DataFrame:
    """Compare each active policy's premium with the 25th percentile for its policy type."""
    active_policies = policy_facts.filter(rules.is_active(as_of))
    active_policies = active_policies.select(
        "policy_id", "policy_type", "risk_category", "premium_amount"
    )
    joined = skew_join(
        active_policies,
        compute_premium_quartiles(active_policies, percentile_error),
        ["policy_type"],
        match_nulls=True,
    )
    return joined.withColumn(
        "in_lowest_quartile",
        F.col("premium_amount") <= F.col("premium_25th_percentile"),
    )


def count_daily_in_force(latest_policies: DataFrame, as_of: date) -> DataFrame:
    """Count in-force, started and ended policies per policy type and day.

    Each policy emits at most two events. The in-force count is a running total of the daily events,
    forward-filled over days with no events.
    """
    started_policies = latest_policies.filter(
        rules.has_valid_term() & (F.col("start_date") <= as_of)
    )
    day, started, ended = F.col("day"), F.col("started"), F.col("ended")
    is_start = F.col("event") == "start_date"
    daily_events = (
        started_policies.unpivot(
            "policy_type", ["start_date", "end_date"], "event", "day"
        )
        .filter(day <= as_of)
        .groupBy("policy_type", day)
        .agg(
            F.count_if(is_start).alias("started"), F.count_if(~is_start).alias("ended")
        )
    )
    event_window = Window.partitionBy("policy_type").orderBy(day)
    periods = daily_events.withColumns(
        {
            "remaining": F.sum(started - ended).over(event_window),
            "quiet_until": F.coalesce(
                F.date_sub(F.lead(day).over(event_window), 1), F.lit(as_of)
            ),
        }
    )
    daily_counts = periods.withColumn(
        "cover_date", F.explode(F.sequence(day, "quiet_until"))
    )
    started, ended = (
        F.when(F.col("cover_date") == day, count).otherwise(0)
        for count in (started, ended)
    )
    in_force = (F.col("remaining") + ended).alias("in_force")
    return daily_counts.select(
        "policy_type",
        "cover_date",
        in_force,
        started.alias("started"),
        ended.alias("ended"),
    )


def merge_coverage_periods(latest_policies: DataFrame) -> DataFrame:
    """Merge each insured vehicle's policies into continuous coverage periods, with the lapse in days before each."""
    intervals = (
        latest_policies.filter(
            all_not_null(*INSURED_VEHICLE_KEY) & rules.has_valid_term()
        )
        .groupBy(*INSURED_VEHICLE_KEY, "start_date")
        .agg(
            F.count("*").alias("policies"),
            F.max(F.coalesce(F.unix_date("end_date"), F.lit(_OPEN_END_SENTINEL))).alias(
                "end"
            ),
        )
    )
    sessions = sessionize_intervals(
        intervals,
        INSURED_VEHICLE_KEY,
        F.unix_date("start_date"),
        F.col("end"),
        max_gap=1,
    )
    return (
        sessions.groupBy(*INSURED_VEHICLE_KEY, "run")
        .agg(
            F.min("start_date").alias("spell_start"),
            F.date_from_unix_date(
                F.nullif(F.max("end"), F.lit(_OPEN_END_SENTINEL))
            ).alias("spell_end"),
            F.sum("policies").alias("policy_count"),
            (F.min_by("gap", "start_date") - 1).alias("lapse_days_before"),
        )
        .drop("run")
    )


def compute_renewal_retention(
    latest_policies: DataFrame, as_of: date, grace_days: int = RENEWAL_GRACE_DAYS
) -> DataFrame:
    """Compute the retention rate and premium change at renewal per expiry month and policy type.

    A renewal is the next policy to start for the same customer and vehicle, unless it starts more than
    `grace_days` after expiry. Only policies whose grace period ended before `as_of` are included.
    """
    terms = latest_policies.filter(all_not_null(*INSURED_VEHICLE_KEY, "start_date"))
    join_keys = [*INSURED_VEHICLE_KEY, "start_date"]
    first_policy_per_day = terms.groupBy(*join_keys).agg(
        F.min(F.struct("start_date", "policy_id", "premium_amount")).alias("first")
    )
    next_policy = (
        F.lead("first")
        .over(Window.partitionBy(*INSURED_VEHICLE_KEY).orderBy("start_date"))
        .alias("next")
    )

    expired_policies = terms.filter(
        rules.has_valid_term() & (F.datediff(F.lit(as_of), "end_date") > grace_days)
    )
    is_renewed = F.datediff("next.start_date", "end_date") <= grace_days
    old_premium = F.col("premium_amount")
    new_premium = F.col("next.premium_amount")
    is_priced_renewal = is_renewed & (old_premium > 0) & (new_premium > 0)
    return (
        skew_join(
            expired_policies,
            first_policy_per_day.select(*join_keys, next_policy),
            join_keys,
        )
        .groupBy(month_start("end_date").alias("expiry_month"), "policy_type")
        .agg(
            F.count("*").alias("expiring"),
            F.count_if(is_renewed).alias("renewed"),
            (F.count_if(is_renewed) / F.count("*")).alias("retention_rate"),
            (
                F.sum(F.when(is_priced_renewal, new_premium))
                / F.sum(F.when(is_priced_renewal, old_premium))
            ).alias("premium_ratio"),
        )
    )


def detect_amendments(policies: DataFrame) -> DataFrame:
    """Return one row per policy change, with its landing time, changed columns, and old and new premium and end date.

    A policy's records with the same `landed_at` are deduplicated with the same tie-breaker as `latest_policies`.
    """
    policy_records = policies.filter(all_not_null("policy_id")).withColumn(
        "delivery", F.col("landed_at")
    )
    versions = keep_latest(
        policy_records, ["policy_id", "delivery"], "landed_at", POLICIES.attributes
    )
    version_structs = versions.select(
        "policy_id", F.struct("landed_at", *POLICIES.attributes).alias("old")
    )
    version_pairs = with_next_value(
        version_structs,
        ["policy_id"],
        ["old"],
        "new",
        has_large_group(policy_records, ["policy_id"]),
    )
    old, new = F.col("old"), F.col("new")
    changes = version_pairs.filter(new.isNotNull()).select(
        "policy_id",
        new["landed_at"].alias("amended_at"),
        concat_true_condition_names(
            {name: ~old[name].eqNullSafe(new[name]) for name in POLICIES.attributes}
        ).alias("changed_columns"),
        *[
            F.col(side)[name].alias(f"{side}_{name}")
            for name in AMENDMENT_COLUMNS
            for side in ("old", "new")
        ],
    )
    return changes.filter(F.col("changed_columns") != "")
