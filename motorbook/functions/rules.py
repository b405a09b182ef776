"""Insurance business rules shared by the batch, incremental and streaming jobs."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from motorbook.functions.common import (
    ColumnOrName,
    as_column,
    bucketize,
    in_period,
    all_not_null,
    ratio_or_zero,
)

# Thresholds and labels set by the business.
CREDIT_SCORE_RANGE = (300, 850)
SPEEDING_THRESHOLD_MPH = 80
RISK_SCORE_MILES = 100
RISK_SCORE_UPPER_BOUNDS = {"LOW": 2, "MEDIUM": 5}
HIGH_RISK = "HIGH"
LOSS_RATIO_UPPER_BOUNDS = {"NORMAL": 150, "HIGH": 300}
EXTREME_LOSS_RATIO = "EXTREME"
PREMIUM_MIDPOINTS = {"LOW": 400, "MEDIUM": 650, "HIGH": 1150}
HIGH_RISK_PREMIUM_FLOOR = 500
PROMPT_SETTLEMENT_DAYS = 30
SLOW_SETTLEMENT_DAYS = 60
RESERVED_STATUSES = ("OPEN", "REOPENED")
UNKNOWN = "UNKNOWN"


def has_valid_credit_score() -> Column:
    return F.col("credit_score").between(*CREDIT_SCORE_RANGE)


def is_speeding() -> Column:
    return F.col("speed") > SPEEDING_THRESHOLD_MPH


def harsh_event_counts() -> list[Column]:
    """Return aggregate expressions that count hard braking and speeding events, each 0 if there are none."""
    return [
        F.count_if("hard_braking_event").alias("hard_braking_count"),
        F.count_if(is_speeding()).alias("speeding_events_count"),
    ]


def risk_score(harsh_events: ColumnOrName, miles: ColumnOrName) -> Column:
    """Return harsh events per 100 miles, or 0 for a vehicle with no recorded mileage."""
    return ratio_or_zero(harsh_events, as_column(miles) / RISK_SCORE_MILES)


def risk_category(score: ColumnOrName) -> Column:
    return bucketize(score, RISK_SCORE_UPPER_BOUNDS, HIGH_RISK)


def premium_midpoint(category: ColumnOrName) -> Column:
    """Return the expected premium for a risk category."""
    return F.coalesce(
        *[
            F.when(as_column(category) == name, premium)
            for name, premium in PREMIUM_MIDPOINTS.items()
        ]
    )


def recommendation(shortfall: ColumnOrName) -> Column:
    return F.when(as_column(shortfall) > 0, "Increase Premium on Renewal").otherwise(
        "Review Policy"
    )


def loss_ratio_columns(
    claims: ColumnOrName, premiums: ColumnOrName
) -> dict[str, Column]:
    """Return the loss ratio (claims as a percentage of premiums) and its severity flag."""
    percentage = ratio_or_zero(claims, premiums, 100)
    flag = bucketize(percentage, LOSS_RATIO_UPPER_BOUNDS, EXTREME_LOSS_RATIO)
    return {"loss_ratio_percentage": percentage, "loss_ratio_flag": flag}


def has_valid_term() -> Column:
    """Check that the policy covers at least one day: it has a start date and doesn't end before it."""
    return all_not_null("start_date") & (
        F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))
    )


def is_active(as_of: date | None = None) -> Column:
    """Check that the policy has not ended by the as-of date, which defaults to today."""
    as_of_date = F.current_date() if as_of is None else F.lit(as_of)
    return F.col("end_date").isNull() | (F.col("end_date") > as_of_date)


def is_covered() -> Column:
    """Check that the claim's incident date falls within the policy term."""
    return in_period("incident_date", "start_date", "end_date")


def is_settled() -> Column:
    return F.col("status") == "CLOSED"


def is_reserved() -> Column:
    """Check whether a reserve is still held for the claim."""
    return F.col("status").isin(*RESERVED_STATUSES)


def is_denied() -> Column:
    return F.col("status").eqNullSafe("DENIED")


def lifecycle_status() -> Column:
    """Derive the claim status: null becomes OPEN, and a closed claim paid after its filing date becomes REOPENED."""
    paid_after_filing = F.col("last_payment_date") > F.col("filed_date")
    return F.coalesce(
        F.when(is_settled() & paid_after_filing, "REOPENED"), "status", F.lit("OPEN")
    )
