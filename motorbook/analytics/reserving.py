"""Claims reserving: paid loss development and outstanding reserve estimates."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from motorbook.functions import rules
from motorbook.functions.common import (
    ColumnOrName,
    month_start,
    zero_if_null,
    all_not_null,
    ratio_or_zero,
    sum_where,
)
from motorbook.operators.dedup import keep_latest
from motorbook.operators.frames import union_all
from motorbook.operators.joins import skew_join
from motorbook.session import materialize
from motorbook.sources.feeds import CLAIMS


def _quarters_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (F.year(end) - F.year(start)) * 4 + F.quarter(end) - F.quarter(start)


def _development_window() -> WindowSpec:
    return Window.partitionBy("accident_quarter").orderBy("development")


def build_paid_triangle(
    latest_claims: DataFrame, payouts: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate payments by accident quarter and development quarter, zero-filling gaps up to the as-of date."""
    payments = payouts.filter(all_not_null("amount_paid")).select(
        "claim_id", "payment_date", "amount_paid"
    )
    cells = (
        skew_join(
            payments,
            latest_claims.select("claim_id", "incident_date"),
            ["claim_id"],
            "inner",
        )
        .filter(F.col("payment_date").between(F.col("incident_date"), as_of))
        .groupBy(
            F.trunc("incident_date", "quarter").alias("accident_quarter"),
            _quarters_between("incident_date", "payment_date").alias("development"),
        )
        .agg(
            F.struct(
                F.count("*").alias("payments"), F.sum("amount_paid").alias("paid")
            ).alias("cell")
        )
    )
    # The collected map stays small: at most one entry per calendar quarter.
    cells_by_development = F.map_from_entries(
        F.collect_list(F.struct("development", "cell"))
    ).alias("cells")
    development_periods = F.sequence(
        F.lit(0), _quarters_between("accident_quarter", F.lit(as_of))
    )
    cell = F.try_element_at("cells", F.col("development"))
    return (
        cells.groupBy("accident_quarter")
        .agg(cells_by_development)
        .withColumn("development", F.explode(development_periods))
        .withColumns(
            {
                "payment_count": zero_if_null(cell["payments"]),
                "paid": zero_if_null(cell["paid"]),
            }
        )
        .drop("cells")
        .withColumn("cumulative_paid", F.sum("paid").over(_development_window()))
    )


def compute_development_factors(triangle: DataFrame) -> DataFrame:
    """Compute the volume-weighted age-to-age factor for each development period after the first."""
    previous_paid = F.lag("cumulative_paid").over(_development_window())
    lagged_triangle = triangle.withColumn("paid_before", previous_paid).filter(
        F.col("development") > 0
    )
    return lagged_triangle.groupBy("development").agg(
        (1 + ratio_or_zero(F.sum("paid"), F.sum("paid_before"))).alias("factor")
    )


def _compute_factors_to_ultimate(triangle: DataFrame) -> DataFrame:
    """Compute the product of all subsequent development factors for each `latest_development`."""
    prior_periods = F.explode(F.sequence(F.lit(0), F.col("development") - 1)).alias(
        "latest_development"
    )
    remaining_factors = compute_development_factors(triangle).select(
        prior_periods, "factor"
    )
    return remaining_factors.groupBy("latest_development").agg(
        F.product("factor").alias("factor")
    )


def estimate_chain_ladder_reserves(triangle: DataFrame) -> DataFrame:
    """Estimate each accident quarter's ultimate loss and reserve by the chain ladder method, with no tail factor."""
    triangle = materialize(triangle)
    diagonal = triangle.groupBy("accident_quarter").agg(
        F.max("development").alias("latest_development"),
        F.max_by("cumulative_paid", "development").alias("paid_to_date"),
    )
    paid = F.col("paid_to_date")
    factor = F.coalesce("factor", F.lit(1.0))
    return diagonal.join(
        _compute_factors_to_ultimate(triangle), "latest_development", "left"
    ).select(
        *diagonal.columns,
        factor.alias("factor_to_ultimate"),
        (paid * factor).alias("ultimate"),
        (paid * (factor - 1)).alias("reserve"),
    )


def estimate_cape_cod_reserves(
    triangle: DataFrame, earned_premiums: DataFrame, as_of: date
) -> DataFrame:
    """Estimate reserves from earned premium by the Cape Cod (Stanard-Buhlmann) method.

    Takes the outputs of `build_paid_triangle` and `finance.allocate_earned_premium_by_month`.

    The chain ladder is volatile for immature quarters because it multiplies a few payments by a large factor. This
    method instead applies the portfolio loss ratio to the undeveloped share of each quarter's premium. Every quarter
    with premium gets a row, even without payments, and uses the development observed in other quarters at the same
    age. If recoveries make the factor zero or negative, the quarter is treated as fully developed.
    """
    premiums = earned_premiums.groupBy(
        F.trunc("earned_month", "quarter").alias("accident_quarter")
    ).agg(F.sum("earned_premium").alias("earned_premium"))
    triangle = materialize(triangle)
    payments = triangle.groupBy("accident_quarter").agg(F.sum("paid").alias("paid"))
    paid = zero_if_null("paid")
    factor = F.coalesce("factor", F.lit(1.0))
    quarters = materialize(
        premiums.withColumn(
            "latest_development", _quarters_between("accident_quarter", F.lit(as_of))
        )
        .join(_compute_factors_to_ultimate(triangle), "latest_development", "left")
        .join(payments, "accident_quarter", "left")
        .select(
            "accident_quarter",
            "earned_premium",
            paid.alias("paid_to_date"),
            F.when(factor > 0, 1 / factor).otherwise(1.0).alias("developed_share"),
            (paid * (factor - 1)).alias("chain_ladder_reserve"),
        )
    )
    premium = F.col("earned_premium")
    developed_share = F.col("developed_share")
    loss_ratio = F.lit(
        quarters.agg(
            ratio_or_zero(F.sum("paid_to_date"), F.sum(premium * developed_share))
        ).first()[0]
    )
    return quarters.withColumns(
        {
            "expected_loss_ratio": loss_ratio,
            "reserve": loss_ratio * premium * (1 - developed_share),
        }
    )


def compute_monthly_reserves(claims: DataFrame, payouts: DataFrame) -> DataFrame:
    """Compute each claim's closing `reserve`, exact to the cent, for the months in which it has activity.

    `earlier_reserve` is the reserve at the previous close, or null in the claim's first month. Each `month` uses only
    the records that had landed by its end. Claim versions and payments are first reduced to one row per claim and
    month, so each window partition is bounded by the number of months, regardless of the claim's record count.
    """

    def to_decimal(column_name: str) -> Column:
        return F.col(column_name).try_cast("decimal(26,2)")

    keys = ["claim_id", "month"]
    month = month_start("landed_at").alias("month")
    month_end_claims = keep_latest(
        claims.withColumn("month", month), keys, "landed_at", CLAIMS.attributes
    )
    state = F.struct("status", "filed_date", to_decimal("claim_amount").alias("due"))
    states = month_end_claims.select(*keys, state.alias("state"))
    monthly_payments = payouts.groupBy("claim_id", month).agg(
        F.sum(to_decimal("amount_paid")).alias("paid"),
        F.max("payment_date").alias("last_payment_date"),
    )
    claim_window = Window.partitionBy("claim_id").orderBy("month")
    snapshots = (
        states.filter(all_not_null("claim_id"))
        .join(monthly_payments.filter(all_not_null("claim_id")), keys, "full")
        .select(
            *keys,
            F.last("state", ignorenulls=True).over(claim_window).alias("state"),
            zero_if_null(F.sum("paid").over(claim_window))
            .cast("decimal(36,2)")
            .alias("paid"),
            F.max("last_payment_date").over(claim_window).alias("last_payment_date"),
        )
    )
    outstanding = F.col("due") - F.col("paid")
    return (
        snapshots.filter(all_not_null("state"))
        .select("*", "state.*")
        .withColumn("status", rules.lifecycle_status())
        .select(
            *keys,
            F.when(rules.is_reserved() & (outstanding > 0), outstanding)
            .otherwise(0)
            .alias("reserve"),
        )
        .withColumn("earlier_reserve", F.lag("reserve").over(claim_window))
    )


def compute_reserve_rollforward(
    claims: DataFrame, payouts: DataFrame, as_of: date
) -> DataFrame:
    """Compute monthly movements in the outstanding reserve, from the first landed claim through the as-of month."""
    reserve = F.col("reserve")
    previous_reserve = F.col("earlier_reserve")
    bounds = claims.agg(F.min(month_start("landed_at")).alias("first")).filter(
        F.col("first") <= as_of
    )
    calendar = bounds.select(
        F.explode(F.sequence("first", F.lit(as_of), F.expr("INTERVAL 1 MONTH"))).alias(
            "month"
        )
    )
    movements = union_all([compute_monthly_reserves(claims, payouts), calendar]).filter(
        F.col("month") <= as_of
    )
    monthly_totals = movements.groupBy("month").agg(
        sum_where(previous_reserve.isNull(), reserve).alias("new_reserve"),
        sum_where(reserve > previous_reserve, reserve - previous_reserve).alias(
            "increases"
        ),
        sum_where(reserve < previous_reserve, previous_reserve - reserve).alias(
            "decreases"
        ),
        F.lit(0).alias("book"),
    )
    net_change = F.col("new_reserve") + F.col("increases") - F.col("decreases")
    closing_reserve = F.sum(net_change).over(
        Window.partitionBy("book").orderBy("month")
    )
    measures = {name: F.col(name) for name in ("new_reserve", "increases", "decreases")}
    measures = {
        "opening_reserve": closing_reserve - net_change,
        **measures,
        "closing_reserve": closing_reserve,
    }
    return monthly_totals.select(
        "month", *[value.cast("double").alias(name) for name, value in measures.items()]
    )
