"""Rank claims by how anomalous they are relative to claims of the same type.

There are no fraud labels to train on, so each indicator is scored by its negative log tail probability, using
the fraction of peer claims with an equal or higher value (Li et al., "ECOD", 2022). The scores are additive,
make no distributional assumptions, and show an investigator which indicator flagged a claim.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorbook.analytics.claims import join_policy_columns
from motorbook.analytics.driving import with_pre_incident_driving
from motorbook.functions.common import positive_or_null, is_finite, zero_if_null
from motorbook.layers.rollups import payout_rollup
from motorbook.operators.joins import skew_join
from motorbook.operators.ordered import with_position
from motorbook.session import materialize

# The default log-scale bins are about 2% wide, which keeps histograms small regardless of the number of claims.
BINS_PER_LOG_UNIT = 50
# Smooth the harsh event rate with this many event-free readings, so that one event in two readings isn't an outlier.
BRAKING_PRIOR_READINGS = 20
_CLAIM_COLUMNS = ("claim_id", "policy_id", "claim_type", "claim_amount")


def build_anomaly_indicators(
    latest_claims: DataFrame,
    latest_policies: DataFrame,
    payouts: DataFrame,
    readings: DataFrame,
) -> DataFrame:
    """Return each claim with one column per anomaly indicator. Higher is more suspicious; null means unknown."""
    claims_with_payouts = latest_claims.join(payout_rollup(payouts), "claim_id", "left")
    claims_with_policy = join_policy_columns(
        claims_with_payouts, latest_policies, "start_date", "end_date", how="left"
    )
    claims = with_pre_incident_driving(materialize(claims_with_policy), readings)
    days_since_start = F.datediff("incident_date", "start_date")
    harsh_events = F.col("hard_braking_count") + F.col("speeding_events_count")
    indicators = {
        "large_amount": F.col("claim_amount"),
        "late_filing": F.abs(F.datediff("filed_date", "incident_date")),
        "new_policy": -F.abs(days_since_start),
        "outside_cover": F.greatest(
            -days_since_start, F.datediff("incident_date", "end_date"), F.lit(0)
        ),
        "overpayment": F.greatest(
            100 * F.col("total_amount_paid") / positive_or_null("claim_amount") - 100,
            F.lit(0),
        ),
        "many_payments": zero_if_null("payment_count"),
        "paid_before_filing": F.greatest(
            F.datediff("filed_date", "first_payment_date"), F.lit(0)
        ),
        "harsh_driving": 100
        * harsh_events
        / (positive_or_null("reading_count") + BRAKING_PRIOR_READINGS),
    }
    return claims.select(
        *_CLAIM_COLUMNS,
        *[expr.cast("double").alias(name) for name, expr in indicators.items()],
    )


def rank_anomalies(
    indicators: DataFrame, bins_per_log_unit: int = BINS_PER_LOG_UNIT
) -> DataFrame:
    """Return each claim's 1-based `anomaly_rank`, `anomaly_score`, `main_reason` and per-indicator scores.

    Indicator values in the same bin are treated as ties. The relative bin width is about 1 / `bins_per_log_unit`.
    """
    indicators = materialize(indicators)
    indicator_cols = indicators.drop(*_CLAIM_COLUMNS).columns
    finite_value = F.when(is_finite("strength"), F.col("strength"))
    binned = indicators.unpivot(
        list(_CLAIM_COLUMNS), indicator_cols, "sign", "strength"
    ).withColumns(
        {
            "peers": F.coalesce(F.trim("claim_type"), F.lit("")),
            "bin": (
                F.signum(finite_value)
                * F.log1p(F.abs(finite_value))
                * bins_per_log_unit
            ).cast("long"),
        }
    )
    peer_window = Window.partitionBy("sign", "peers")
    tail_count = F.sum("count").over(peer_window.orderBy(F.desc("bin")))
    histograms = (
        binned.filter(F.col("bin").isNotNull()).groupBy("sign", "peers", "bin").count()
    )
    bin_scores = histograms.withColumn(
        "rarity", F.log(F.sum("count").over(peer_window) / tail_count)
    )

    score_cols = {name: f"{name}_score" for name in indicator_cols}
    claims = (
        skew_join(binned, bin_scores, ["sign", "peers", "bin"])
        .groupBy(*_CLAIM_COLUMNS)
        .agg(
            *[
                zero_if_null(
                    F.max(F.when(F.col("sign") == name, F.col("rarity")))
                ).alias(col)
                for name, col in score_cols.items()
            ]
        )
    )
    total_score = sum(F.col(col) for col in score_cols.values())
    top_indicator = F.greatest(
        *[
            F.struct(F.col(col).alias("score"), F.lit(name).alias("sign"))
            for name, col in score_cols.items()
        ]
    )
    ranked = with_position(
        claims.withColumn("_calmness", -total_score), [], ["_calmness", "claim_id"]
    )
    return ranked.select(
        *_CLAIM_COLUMNS,
        F.col("position").alias("anomaly_rank"),
        total_score.alias("anomaly_score"),
        F.when(total_score > 0, top_indicator["sign"]).alias("main_reason"),
        *score_cols.values(),
    )
