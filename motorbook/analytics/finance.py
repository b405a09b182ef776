"""Additional loss ratio reports: monthly trends, restatements, earned premium and segment breakdowns."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorbook.functions import rules
from motorbook.functions.common import month_start, zero_if_null, ratio_or_zero
from motorbook.layers.gold import MONTHLY_AMOUNT_COLUMNS, aggregate_monthly_amounts
from motorbook.operators.frames import union_all
from motorbook.operators.joins import skew_join
from motorbook.session import materialize

TRAILING_MONTHS = 12
OPEN_ENDED_TERM_DAYS = 365
PLACEHOLDER_END_YEAR = 9999
SEGMENTS = ("state", "policy_type", "risk_category")


def _sum_columns(*columns: str) -> list[Column]:
    return [zero_if_null(F.sum(column)).alias(column) for column in columns]


def build_monthly_ledger(policy_facts: DataFrame, claim_facts: DataFrame) -> DataFrame:
    """Build a gap-filled monthly ledger of premiums, paid claims and reserves, with trailing 12-month totals."""
    monthly_amounts = materialize(aggregate_monthly_amounts(policy_facts, claim_facts))
    month = F.col("month")
    one_month = F.expr("INTERVAL 1 MONTH")
    calendar = monthly_amounts.agg(
        F.sequence(F.min(month), F.max(month), one_month).alias("months")
    ).select(F.explode("months").alias("month"), F.lit(True).alias("in_calendar"))
    trailing_amounts = monthly_amounts.select(
        F.explode(
            F.sequence(month, month + one_month * (TRAILING_MONTHS - 1), one_month)
        ).alias("month"),
        F.col("total_premiums_collected").alias("trailing_premiums"),
        (zero_if_null("total_claims_paid") + zero_if_null("claims_reserved")).alias(
            "trailing_claims"
        ),
    )
    return (
        union_all([monthly_amounts, trailing_amounts, calendar])
        .groupBy(month)
        .agg(
            *_sum_columns(
                *MONTHLY_AMOUNT_COLUMNS, "trailing_premiums", "trailing_claims"
            ),
            F.bool_or("in_calendar").alias("keep"),
        )
        .filter("keep")
        .drop("keep")
        .withColumn(
            "trailing_loss_ratio_percentage",
            ratio_or_zero("trailing_claims", "trailing_premiums", 100),
        )
    )


def compute_restatement(reported: DataFrame, restated: DataFrame) -> DataFrame:
    """Compare each month of an earlier `kpi_loss_ratio` snapshot with a later snapshot."""
    metric_columns = {
        "premiums": "total_premiums_collected",
        "percentage": "loss_ratio_percentage",
        "flag": "loss_ratio_flag",
    }
    joined = reported.alias("reported").join(
        restated.alias("restated"), "month", "left"
    )
    columns = [
        F.col(f"{side}.{column}").alias(f"{side}_{label}")
        for label, column in metric_columns.items()
        for side in ("reported", "restated")
    ]
    flag_changed = ~F.col("reported_flag").eqNullSafe(F.col("restated_flag"))
    return joined.select("month", *columns).withColumn("flag_changed", flag_changed)


def get_earning_terms(latest_policies: DataFrame, as_of: date) -> DataFrame:
    """Return policies started by `as_of` with a positive premium, adding `daily_premium` and the `last_day` earned."""
    term_end = F.coalesce(
        "end_date", F.date_add("start_date", OPEN_ENDED_TERM_DAYS - 1)
    )
    started_policies = latest_policies.filter(
        rules.has_valid_term()
        & (F.col("premium_amount") > 0)
        & (F.col("start_date") <= as_of)
    )
    return started_policies.withColumns(
        {
            "daily_premium": F.col("premium_amount")
            / (F.datediff(term_end, "start_date") + 1),
            "last_day": F.least(term_end, F.lit(as_of)),
        }
    )


def get_balance_sheet_terms(latest_policies: DataFrame, as_of: date) -> DataFrame:
    """Apply `get_earning_terms`, treating end dates in year 9999 as open-ended so the premium is earned over one year."""
    normalized_end_date = F.when(
        F.year("end_date") < PLACEHOLDER_END_YEAR, F.col("end_date")
    )
    return get_earning_terms(
        latest_policies.withColumn("end_date", normalized_end_date), as_of
    )


def allocate_earned_premium_by_month(terms: DataFrame) -> DataFrame:
    """Prorate `get_earning_terms` output into monthly `policy_days` and `earned_premium` rows for the caller to sum.

    Policies with the same type and dates are pre-aggregated.
    """
    start_date = F.col("start_date")
    last_day = F.col("last_day")
    month = F.col("earned_month")
    earned_days = (
        F.datediff(F.least(last_day, F.last_day(month)), F.greatest(start_date, month))
        + 1
    )
    return (
        terms.groupBy("policy_type", start_date, last_day)
        .agg(
            F.count("*").alias("policies"),
            F.sum("daily_premium").alias("daily_premium"),
        )
        .withColumn(
            "earned_month",
            F.explode(
                F.sequence(
                    month_start(start_date), last_day, F.expr("INTERVAL 1 MONTH")
                )
            ),
        )
        .select(
            month,
            "policy_type",
            (earned_days * F.col("policies")).alias("policy_days"),
            (earned_days * F.col("daily_premium")).alias("earned_premium"),
        )
    )


def compute_unearned_premium(latest_policies: DataFrame, as_of: date) -> DataFrame:
    """Compute written premium, earned premium and the unearned premium reserve per month and policy type."""
    terms = get_balance_sheet_terms(latest_policies, as_of)
    written_premiums = terms.select(
        month_start("start_date").alias("month"),
        "policy_type",
        F.col("premium_amount").alias("written_premium"),
    )
    movements = union_all(
        [
            written_premiums,
            allocate_earned_premium_by_month(terms).withColumnRenamed(
                "earned_month", "month"
            ),
        ]
    )
    monthly_totals = movements.groupBy("month", "policy_type").agg(
        *_sum_columns("written_premium", "earned_premium")
    )
    net_change = F.col("written_premium") - F.col("earned_premium")
    return monthly_totals.withColumn(
        "unearned_premium",
        F.sum(net_change).over(Window.partitionBy("policy_type").orderBy("month")),
    )


def compute_earned_loss_ratio(
    latest_policies: DataFrame, latest_claims: DataFrame, as_of: date
) -> DataFrame:
    """Compute the ratio of incurred claims to earned premium (daily pro rata) per month and policy type."""
    terms = get_earning_terms(latest_policies, as_of)
    start_date = F.col("start_date")
    last_day = F.col("last_day")
    payable_claims = latest_claims.filter(
        (F.col("claim_amount") > 0) & ~rules.is_denied()
    )
    incurred_losses = (
        skew_join(
            payable_claims,
            terms.select("policy_id", "policy_type", start_date, last_day),
            ["policy_id"],
            "inner",
        )
        .filter(F.col("incident_date").between(start_date, last_day))
        .groupBy(month_start("incident_date").alias("earned_month"), "policy_type")
        .agg(F.sum("claim_amount").alias("incurred"))
    )
    grouped = union_all(
        [allocate_earned_premium_by_month(terms), incurred_losses]
    ).groupBy("earned_month", "policy_type")
    totals = grouped.agg(*_sum_columns("policy_days", "earned_premium", "incurred"))
    return totals.withColumn(
        "loss_ratio_percentage", ratio_or_zero("incurred", "earned_premium", 100)
    )


def build_segment_cube(policy_facts: DataFrame, claim_facts: DataFrame) -> DataFrame:
    """Build a loss ratio cube over `SEGMENTS`, including all subtotals.

    `grouping_level` is a bitmask of the rolled-up segment columns (4, 2 and 1), which distinguishes a subtotal
    from a null segment value.
    """
    losses = claim_facts.groupBy(*SEGMENTS).agg(
        F.sum(F.when(rules.is_settled(), F.col("total_amount_paid"))).alias(
            "claims_paid"
        ),
        F.sum(F.when(rules.is_reserved(), F.col("claim_amount"))).alias(
            "claims_reserved"
        ),
    )
    policies = policy_facts.select(
        *SEGMENTS, "policy_id", F.col("premium_amount").alias("premiums")
    )
    amount_columns = ("premiums", "claims_paid", "claims_reserved")
    return (
        union_all([policies, losses])
        .cube(*SEGMENTS)
        .agg(
            F.grouping_id().cast("int").alias("grouping_level"),
            F.count_distinct("policy_id").alias("total_policies"),
            *_sum_columns(*amount_columns),
        )
        .select("grouping_level", *SEGMENTS, "total_policies", *amount_columns)
        .withColumns(
            rules.loss_ratio_columns(
                F.col("claims_paid") + F.col("claims_reserved"), "premiums"
            )
        )
    )
