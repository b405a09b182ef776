"""Anomaly checks for records that are individually valid but suspicious in combination."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorbook.functions.common import all_not_null, sum_where
from motorbook.functions.rules import has_valid_term
from motorbook.layers.bronze import filter_valid_readings
from motorbook.layers.silver import with_clean_name
from motorbook.operators.frames import repeat_rows
from motorbook.operators.intervals import find_overlapping_pairs
from motorbook.operators.similarity import find_fuzzy_matches

REPEAT_PAYMENT_DAYS = 7
# Tolerance between consecutive odometer readings, added to the distance possible at top speed.
ODOMETER_SLACK_MILES = 1
TOP_SPEED_MPH = 150


def policy_overlaps(latest_policies: DataFrame) -> DataFrame:
    """Return pairs of policies with overlapping terms for the same customer and vehicle."""
    keys = ["customer_id", "vehicle_id"]
    valid_policies = latest_policies.filter(all_not_null(*keys) & has_valid_term())
    earlier, later = F.col("earlier"), F.col("later")
    overlap_start = later["start_date"]
    overlap_end = F.least(earlier["end_date"], later["end_date"])
    return find_overlapping_pairs(
        valid_policies, keys, "policy_id", "start_date", "end_date"
    ).select(
        F.least(earlier["policy_id"], later["policy_id"]).alias("policy_id_a"),
        F.greatest(earlier["policy_id"], later["policy_id"]).alias("policy_id_b"),
        *keys,
        overlap_start.alias("overlap_start"),
        overlap_end.alias("overlap_end"),
        (F.datediff(overlap_end, overlap_start) + 1).alias("overlap_days"),
    )


def repeated_payments(
    payouts: DataFrame, within_days: int = REPEAT_PAYMENT_DAYS
) -> DataFrame:
    """Return payments made within `within_days` of a previous payment with the same claim and amount.

    Payments are aggregated by day first, so each window partition holds at most one row per date.
    """
    keys = ["claim_id", "amount_paid"]
    day = F.col("payment_date")
    daily_counts = (
        payouts.filter(all_not_null("claim_id", day) & (F.col("amount_paid") > 0))
        .groupBy(*keys, day)
        .count()
    )
    with_previous_day = daily_counts.withColumn(
        "day_before", F.lag(day).over(Window.partitionBy(*keys).orderBy(day))
    )
    # Each day's first payment is compared with the previous payment date; the rest are same-day repeats.
    predecessors = F.stack(
        F.lit(2), "day_before", F.lit(1).cast("long"), day, F.col("count") - 1
    )
    gaps = with_previous_day.select(
        *keys, day, predecessors.alias("previous_payment_date", "payments")
    ).withColumn("days_apart", F.datediff(day, "previous_payment_date"))
    return repeat_rows(gaps.filter(F.col("days_apart") <= within_days), "payments")


def odometer_anomalies(readings: DataFrame) -> DataFrame:
    """Return policies with an odometer rollback or an implausible jump."""
    return odometer_steps(readings).filter(
        F.col("rollback_count") + F.col("jump_count") > 0
    )


def odometer_steps(readings: DataFrame) -> DataFrame:
    """Count steps between consecutive odometer readings by type, and sum the plausible miles, per policy.

    Deltas are computed within each policy and hour, then from each hour's last reading to the next hour's
    first. Partitioning by hour spreads a large fleet policy across tasks to avoid skew.
    """
    mileage_readings = (
        filter_valid_readings(readings)
        .filter(F.col("mileage") >= 0)
        .select("policy_id", F.unix_micros("timestamp").alias("micros"), "mileage")
        .distinct()
        .withColumn("hour", F.floor(F.col("micros") / 3_600_000_000))
    )
    hour_window = Window.partitionBy("policy_id", "hour").orderBy("micros", "mileage")
    within_hour_deltas = mileage_readings.withColumns(
        {
            "miles": F.col("mileage") - F.lag("mileage").over(hour_window),
            "elapsed": F.col("micros") - F.lag("micros").over(hour_window),
            "is_last": F.lead("micros").over(hour_window).isNull(),
        }
    )
    hourly_stats = within_hour_deltas.groupBy("policy_id", "hour").agg(
        *[
            agg_expr.alias(name)
            for name, agg_expr in _odometer_step_aggregates().items()
        ],
        F.min("micros").alias("first_micros"),
        F.max("micros").alias("last_micros"),
        F.max(F.when(F.isnull("elapsed"), F.col("mileage"))).alias("first_mileage"),
        F.max(F.when(F.col("is_last"), F.col("mileage"))).alias("last_mileage"),
        F.min("mileage").alias("least_mileage"),
        F.max("mileage").alias("greatest_mileage"),
    )
    policy_window = Window.partitionBy("policy_id").orderBy("hour")
    cross_hour_deltas = hourly_stats.withColumns(
        {
            "miles": F.col("first_mileage") - F.lag("last_mileage").over(policy_window),
            "elapsed": F.col("first_micros") - F.lag("last_micros").over(policy_window),
        }
    )
    return cross_hour_deltas.groupBy("policy_id").agg(
        *[
            (F.sum(name) + agg_expr).alias(name)
            for name, agg_expr in _odometer_step_aggregates().items()
        ],
        (F.max("greatest_mileage") - F.min("least_mileage")).alias("range_miles"),
    )


def max_plausible_miles(elapsed_micros: Column) -> Column:
    """Return the maximum plausible odometer increase for the elapsed time."""
    return ODOMETER_SLACK_MILES + elapsed_micros / 1e6 / (3600 / TOP_SPEED_MPH)


def _odometer_step_aggregates() -> dict[str, Column]:
    """Build the odometer step aggregates over the `miles` and `elapsed` (microseconds) columns."""
    miles = F.col("miles")
    max_miles = max_plausible_miles(F.col("elapsed"))
    return {
        "step_count": F.count(miles),
        "rollback_count": F.count_if(miles < 0),
        "jump_count": F.count_if(miles > max_miles),
        "plausible_miles": sum_where(miles.between(0, max_miles), miles),
    }


def similar_customers(customers: DataFrame) -> DataFrame:
    """Return pairs of customer names with the same birth date and an edit distance of one or two."""
    identities = (
        with_clean_name(customers)
        .filter(all_not_null("dob") & (F.col("clean_name") != ""))
        .groupBy("dob", "clean_name")
        .agg(F.min("customer_id").alias("customer_id"))
    )
    return find_fuzzy_matches(identities, ["dob"], "clean_name").select(
        "a.dob",
        F.col("a.clean_name").alias("name_a"),
        F.col("b.clean_name").alias("name_b"),
        "edit_distance",
        F.col("a.customer_id").alias("customer_id_a"),
        F.col("b.customer_id").alias("customer_id_b"),
    )
