"""Timeliness checks for late-arriving records and inactive devices."""

from collections.abc import Callable
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorbook.functions.common import (
    in_period,
    month_start,
    sum_where,
    non_negative_or_null,
)
from motorbook.operators.frames import union_all
from motorbook.operators.quantiles import MEDIAN, rank_histogram, exact_quantile
from motorbook.sources.feeds import CLAIMS, CUSTOMERS, PAYOUTS, TELEMATICS, Feed

# Event time column per feed. Policies have none, since they can be sent before their start date.
EVENT_TIME_COLUMNS = {
    CUSTOMERS: "updated_at",
    CLAIMS: "filed_date",
    PAYOUTS: "payment_date",
    TELEMATICS: "timestamp",
}
LATE_AFTER_DAYS = 7
INACTIVE_AFTER_DAYS = 90


def landing_delay(get_typed_records: Callable[[Feed], DataFrame]) -> DataFrame:
    """Summarize the delay from event time to landing, in calendar days, per feed and landing month.

    This shows how long to wait after month end before finalizing its figures. Records with no event date, or
    one after their landing date, are counted separately and excluded from the delay statistics.
    """
    keys = ["feed", "landed_month"]
    delay_days = F.col("days")
    delays = union_all(
        get_typed_records(feed).select(
            F.lit(feed.name).alias("feed"),
            month_start("landed_at").alias("landed_month"),
            F.datediff("landed_at", event_time_col).alias("days"),
        )
        for feed, event_time_col in EVENT_TIME_COLUMNS.items()
    )
    histogram = (
        delays.groupBy(*keys, delay_days)
        .count()
        .withColumn("delay", non_negative_or_null(delay_days))
    )
    return (
        rank_histogram(histogram, keys, "days", F.when(delay_days >= 0, F.col("count")))
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("record_count"),
            sum_where(delay_days.isNull(), "count").alias("undated_count"),
            sum_where(delay_days < 0, "count").alias("future_count"),
            sum_where(delay_days > LATE_AFTER_DAYS, "count").alias("late_count"),
            exact_quantile("delay", MEDIAN).alias("median_delay_days"),
            exact_quantile("delay", Fraction(99, 100)).alias("p99_delay_days"),
        )
    )


def find_inactive_devices(
    latest_policies: DataFrame,
    readings: DataFrame,
    as_of: date,
    threshold_days: int = INACTIVE_AFTER_DAYS,
) -> DataFrame:
    """Return in-force policies whose device last reported over `threshold_days` ago, leaving their score stale.

    Inactivity is measured from the last landing time, because the score uses readings regardless of their timestamp.
    `bad_clock_count` counts readings whose timestamp is unparseable, after landing or over a year before it.
    """
    event_time = F.col("timestamp")
    landed_at = F.col("landed_at")
    is_valid_time = F.coalesce(
        event_time.between(landed_at - F.expr("INTERVAL 365 DAYS"), landed_at),
        F.lit(False),
    )
    device_activity = (
        readings.filter(F.to_date(landed_at) <= as_of)
        .groupBy("policy_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(~is_valid_time).alias("bad_clock_count"),
            F.max(landed_at).alias("last_landed_at"),
        )
        .withColumn("silent_days", F.datediff(F.lit(as_of), "last_landed_at"))
    )
    in_force_policies = latest_policies.filter(
        in_period(F.lit(as_of), "start_date", "end_date")
    )
    vehicles = in_force_policies.select("policy_id", "customer_id", "vehicle_id")
    return vehicles.join(
        device_activity.filter(F.col("silent_days") > threshold_days), "policy_id"
    )
