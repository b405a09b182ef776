"""Reports on telematics readings, by far the largest feed.

A single fleet policy may produce a large share of all readings. To limit skew, readings are pre-aggregated
per policy and half hour, day or month before any sort or join by policy.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorbook.functions import rules
from motorbook.functions.common import (
    is_finite,
    month_start,
    all_not_null,
    sum_where,
    non_negative_or_null,
)
from motorbook.layers.bronze import filter_valid_readings
from motorbook.operators.frames import fill_zeros
from motorbook.operators.intervals import sessionize_intervals
from motorbook.operators.joins import skew_join
from motorbook.sources.feeds import TELEMATICS

TRIP_GAP_MINUTES = 30
PRE_INCIDENT_DAYS = 30
SPEED_PERCENTILES = (50, 90, 99)
# Rank error is at most about 1/4000 of the group size; distinct count error is typically 0.8%.
SPEED_SKETCH_ACCURACY = 4000
HLL_LG_CONFIG_K = 14


def aggregate_telematics(readings: DataFrame) -> DataFrame:
    """Aggregate mileage, harsh events and the time range of readings per policy id, including unknown policies.

    `hard_braking_count` is null if `hard_braking_event` is null in all of a policy's readings.
    """
    return readings.groupBy("policy_id").agg(
        F.count("*").alias("reading_count"),
        (F.max("mileage") - F.min("mileage")).alias("total_miles_driven"),
        F.when(
            F.count("hard_braking_event") > 0, F.count_if("hard_braking_event")
        ).alias("hard_braking_count"),
        F.count_if(rules.is_speeding()).alias("speeding_events_count"),
        F.min("timestamp").alias("first_reading"),
        F.max("timestamp").alias("last_reading"),
    )


def trip_segment_aggregates() -> list[Column]:
    """Return the aggregate expressions for the deduplicated readings of a trip or trip segment."""
    return [
        F.min("timestamp").alias("trip_start"),
        F.max("timestamp").alias("trip_end"),
        F.count("*").alias("reading_count"),
        F.min(non_negative_or_null("mileage")).alias("least_mileage"),
        F.max(non_negative_or_null("mileage")).alias("greatest_mileage"),
        F.max("speed").alias("max_speed"),
        *rules.harsh_event_counts(),
    ]


def select_trip_columns(trips: DataFrame) -> DataFrame:
    """Select the output columns for trips aggregated with `trip_segment_aggregates`."""
    miles = (F.col("greatest_mileage") - F.col("least_mileage")).alias("miles")
    event_columns = ("hard_braking_count", "speeding_events_count")
    return trips.select(
        "policy_id",
        "trip_start",
        "trip_end",
        "reading_count",
        miles,
        "max_speed",
        *event_columns,
    )


def sessionize_trips(
    readings: DataFrame, gap_minutes: int = TRIP_GAP_MINUTES
) -> DataFrame:
    """Sessionize each policy's deduplicated readings into trips, splitting on gaps longer than `gap_minutes`.

    A time bucket of that length can't contain a split, so buckets are aggregated in parallel and then merged.
    """
    time_bucket = F.floor(F.unix_seconds("timestamp") / (gap_minutes * 60))
    deduplicated = filter_valid_readings(readings).select(*TELEMATICS.fields).distinct()
    segments = deduplicated.groupBy("policy_id", time_bucket.alias("slot")).agg(
        *trip_segment_aggregates()
    )
    start_micros = F.unix_micros("trip_start")
    end_micros = F.unix_micros("trip_end")
    sessions = sessionize_intervals(
        segments, ["policy_id"], start_micros, end_micros, gap_minutes * 60_000_000
    ).groupBy("policy_id", "run")
    return select_trip_columns(
        sessions.agg(
            *[F.min(name).alias(name) for name in ("trip_start", "least_mileage")],
            *[
                F.max(name).alias(name)
                for name in ("trip_end", "greatest_mileage", "max_speed")
            ],
            *[
                F.sum(name).alias(name)
                for name in (
                    "reading_count",
                    "hard_braking_count",
                    "speeding_events_count",
                )
            ],
        )
    )


def aggregate_daily_driving(readings: DataFrame) -> DataFrame:
    """Aggregate valid readings to one row per policy and `day`."""
    return (
        filter_valid_readings(readings)
        .groupBy("policy_id", F.to_date("timestamp").alias("day"))
        .agg(
            F.count("*").alias("reading_count"),
            *rules.harsh_event_counts(),
            F.max("speed").alias("max_speed"),
            F.max("timestamp").alias("last_reading"),
        )
    )


def with_pre_incident_driving(
    claims: DataFrame, readings: DataFrame, lookback_days: int = PRE_INCIDENT_DAYS
) -> DataFrame:
    """Enrich each claim with its policy's driving metrics for the `lookback_days` before the incident date.

    The range join uses date buckets of that length, so each distinct incident date joins to the daily rows of at
    most two buckets, regardless of how many claims and readings a fleet has.
    """
    join_keys = ["policy_id", "incident_date"]

    def to_date_bucket(day: Column) -> Column:
        return F.floor(F.unix_date(day) / lookback_days)

    buckets = F.sequence(
        to_date_bucket(F.date_sub("incident_date", lookback_days)),
        to_date_bucket(F.date_sub("incident_date", 1)),
    )
    incidents = (
        claims.select(*join_keys).distinct().withColumn("block", F.explode(buckets))
    )
    count_exprs = {
        "reading_count": F.sum("reading_count"),
        "driving_days": F.count("*"),
        "hard_braking_count": F.sum("hard_braking_count"),
        "speeding_events_count": F.sum("speeding_events_count"),
    }
    driving_metrics = (
        incidents.join(
            aggregate_daily_driving(readings).withColumn(
                "block", to_date_bucket(F.col("day"))
            ),
            ["policy_id", "block"],
        )
        .filter(F.datediff("incident_date", "day").between(1, lookback_days))
        .groupBy(*join_keys)
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.max("max_speed").alias("max_speed"),
        )
    )
    return fill_zeros(skew_join(claims, driving_metrics, join_keys), list(count_exprs))


def find_uncovered_driving(
    latest_policies: DataFrame, readings: DataFrame
) -> DataFrame:
    """Find policies whose vehicle was moving before coverage started or after it ended."""
    terms = latest_policies.filter(rules.has_valid_term()).select(
        "policy_id", "start_date", "end_date"
    )
    is_before_start = F.col("day") < F.col("start_date")
    is_after_end = F.col("day") > F.col("end_date")
    return (
        aggregate_daily_driving(readings.filter(F.col("speed") > 0))
        .join(terms, "policy_id")
        .groupBy("policy_id")
        .agg(
            F.sum("reading_count").alias("moving_readings"),
            sum_where(is_before_start, "reading_count").alias("readings_before_start"),
            sum_where(is_after_end, "reading_count").alias("readings_after_end"),
            F.count_if(is_before_start | is_after_end).alias("uncovered_days"),
            F.max(F.when(is_before_start | is_after_end, F.col("last_reading"))).alias(
                "last_uncovered_at"
            ),
        )
        .filter(F.col("uncovered_days") > 0)
    )


def estimate_speed_quantiles(
    latest_policies: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute approximate speed percentiles per month and policy type."""
    speeds = (
        filter_valid_readings(readings)
        .filter(is_finite("speed") & (F.col("speed") >= 0))
        .select("policy_id", month_start("timestamp").alias("reading_month"), "speed")
    )
    percentiles = F.percentile_approx(
        "speed", [percent / 100 for percent in SPEED_PERCENTILES], SPEED_SKETCH_ACCURACY
    )
    return (
        skew_join(
            speeds,
            latest_policies.select("policy_id", "policy_type"),
            ["policy_id"],
            "inner",
        )
        .groupBy("reading_month", "policy_type")
        .agg(
            F.count("*").alias("reading_count"),
            *[
                percentiles[index].alias(f"speed_p{percent}")
                for index, percent in enumerate(SPEED_PERCENTILES)
            ],
        )
    )


def estimate_reporting_policies(
    readings: DataFrame, trailing_days: int = 30
) -> DataFrame:
    """Estimate the number of distinct policies with readings on each day and over the trailing window.

    A single scan builds one HyperLogLog sketch per day; the trailing count comes from a union of those sketches.
    """
    # Hash the ids because the sketch ignores empty strings.
    daily_sketches = (
        filter_valid_readings(readings)
        .groupBy(F.to_date("timestamp").alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg(F.xxhash64("policy_id"), HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    is_same_day = F.col("day") == F.col("reading_date")
    return (
        daily_sketches.withColumn(
            "reading_date",
            F.explode(F.sequence("day", F.date_add("day", trailing_days - 1))),
        )
        .groupBy("reading_date")
        .agg(
            F.max(F.when(is_same_day, F.col("readings"))).alias("reading_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "policies_that_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                f"policies_{trailing_days}_days"
            ),
        )
        .filter(all_not_null("reading_count"))
    )


def find_hot_keys(df: DataFrame, key: str, share_denominator: int = 100) -> DataFrame:
    """Find values of `key` that account for at least `1 / share_denominator` of the records landed in a month.

    Counts are exact: partial aggregation already makes a hot key as cheap to count as any other.
    """
    key_counts = (
        df.filter(all_not_null(key))
        .groupBy(month_start("landed_at").alias("landed_month"), key)
        .agg(F.count("*").alias("estimated_rows"))
    )
    monthly_totals = key_counts.groupBy("landed_month").agg(
        F.sum("estimated_rows").alias("month_rows")
    )
    joined = skew_join(key_counts, monthly_totals, ["landed_month"], "inner")
    return joined.filter(
        F.col("estimated_rows") * share_denominator >= F.col("month_rows")
    )
