"""Predefined analytics reports. `source_dir` is a feed archive or the output directory of a build."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from motorbook.analytics import (
    claims,
    customers,
    driving,
    finance,
    portfolio,
    reserving,
    risk,
)
from motorbook.functions.common import all_not_null
from motorbook.layers import gold, rollups
from motorbook.plans.book import YEAR_END, open_book

PREVIOUS_CLOSE = datetime(2025, 1, 1, tzinfo=timezone.utc)


def payout_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the total paid and payment dates per claim ID, including payments with no matching claim."""
    return rollups.payout_rollup(open_book(spark, source_dir).payouts)


def claim_settlement_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the lag from filing to last payment by month, including reopened claims."""
    return claims.compute_settlement_lag(open_book(spark, source_dir).claim_facts)


def claims_customer_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each claim to the customer version that was valid on the incident date."""
    book = open_book(spark, source_dir)
    return claims.join_policyholder_at_incident(
        book.latest_claims, book.latest_policies, book.dimension
    )


def open_claims_aging(
    spark: SparkSession, source_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Summarize the backlog of open and reopened claims by type and age."""
    return claims.summarize_backlog_by_age(
        open_book(spark, source_dir).claim_facts, as_of
    )


def coverage_limit_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find claims whose payments exceeded the policy's coverage limit, with the breach date."""
    book = open_book(spark, source_dir)
    return claims.find_limit_breaches(
        book.latest_claims, book.latest_policies, book.payouts
    )


def largest_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten largest covered claims per incident month and policy type."""
    book = open_book(spark, source_dir)
    return claims.get_largest_claims(book.latest_claims, book.latest_policies)


def claim_surge_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect days with a surge in one claim type, such as after a storm."""
    return claims.detect_surge_days(open_book(spark, source_dir).latest_claims)


def claim_audit_sample(
    spark: SparkSession, source_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified sample of one in twenty claims, with sampling weights."""
    return claims.sample_claims_for_audit(
        open_book(spark, source_dir).latest_claims, seed=seed
    )


def paid_development_triangle(
    spark: SparkSession, source_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Build the paid loss triangle by accident quarter and development quarter."""
    book = open_book(spark, source_dir)
    return reserving.build_paid_triangle(book.latest_claims, book.payouts, as_of)


def chain_ladder_reserves(
    spark: SparkSession, source_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Estimate the ultimate loss and outstanding reserve for each accident quarter."""
    return reserving.estimate_chain_ladder_reserves(
        paid_development_triangle(spark, source_dir, as_of)
    )


def cape_cod_reserves(
    spark: SparkSession, source_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Estimate each accident quarter's reserve from earned premium, as a more stable check on the chain ladder."""
    terms = finance.get_balance_sheet_terms(
        open_book(spark, source_dir).latest_policies, as_of
    )
    triangle = paid_development_triangle(spark, source_dir, as_of)
    return reserving.estimate_cape_cod_reserves(
        triangle, finance.allocate_earned_premium_by_month(terms), as_of
    )


def claim_reserve_rollforward(
    spark: SparkSession, source_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Roll forward claim reserves as known at each month-end close: opening, new, increases, decreases, closing."""
    book = open_book(spark, source_dir)
    return reserving.compute_reserve_rollforward(book.claims, book.payouts, as_of)


def unearned_premium_reserve(
    spark: SparkSession, source_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Compute written, earned and unearned premium per month and policy type."""
    return finance.compute_unearned_premium(
        open_book(spark, source_dir).latest_policies, as_of
    )


def monthly_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a gap-filled monthly ledger of premiums and claims, with a trailing twelve-month loss ratio."""
    book = open_book(spark, source_dir)
    return finance.build_monthly_ledger(book.policy_facts, book.claim_facts)


def loss_ratio_restatement(
    spark: SparkSession, source_dir: str, closed_at: datetime = PREVIOUS_CLOSE
) -> DataFrame:
    """Compare the loss ratio as known at a past close to its value restated with all later records."""
    current_book = open_book(spark, source_dir)
    reported, restated = (
        gold.kpi_loss_ratio(book.policy_facts, book.claim_facts)
        for book in (current_book.as_known_at(closed_at), current_book)
    )
    return finance.compute_restatement(reported, restated)


def earned_loss_ratio(
    spark: SparkSession, source_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Compute the loss ratio on deduplicated records, with premium earned pro rata over the covered days."""
    book = open_book(spark, source_dir)
    return finance.compute_earned_loss_ratio(
        book.latest_policies, book.latest_claims, as_of
    )


def loss_ratio_segment_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the loss ratio for every combination of state, policy type and risk category, with subtotals."""
    book = open_book(spark, source_dir)
    return finance.build_segment_cube(book.policy_facts, book.claim_facts)


def active_policy_premium_quartile(
    spark: SparkSession, source_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return each active policy with the lower premium quartile for its policy type."""
    return portfolio.compute_active_premium_quartile(
        open_book(spark, source_dir).policy_facts, as_of
    )


def policies_in_force_daily(
    spark: SparkSession, source_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Count the policies in force, started and ended per day and policy type."""
    return portfolio.count_daily_in_force(
        open_book(spark, source_dir).latest_policies, as_of
    )


def coverage_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each insured vehicle's continuous coverage periods and the lapses between them."""
    return portfolio.merge_coverage_periods(
        open_book(spark, source_dir).latest_policies
    )


def renewal_retention(
    spark: SparkSession, source_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Compute the renewal rate of expiring policies and the premium change at renewal."""
    return portfolio.compute_renewal_retention(
        open_book(spark, source_dir).latest_policies, as_of
    )


def policy_amendments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the policy audit trail: each record that amended a policy and what it changed."""
    return portfolio.detect_amendments(open_book(spark, source_dir).policies)


def telematics_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate miles, hard braking and speeding per reported policy ID, including unknown IDs."""
    return driving.aggregate_telematics(open_book(spark, source_dir).readings)


def telematics_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessionize each policy's readings into trips, with distance, maximum speed and harsh events."""
    return driving.sessionize_trips(open_book(spark, source_dir).readings)


def monthly_risk_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count month-over-month policy transitions between risk categories."""
    return risk.compute_risk_migration(open_book(spark, source_dir).readings)


def pre_incident_driving(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize how the insured vehicle was driven in the thirty days before each claim's incident."""
    book = open_book(spark, source_dir)
    incidents = book.latest_claims.select("claim_id", "policy_id", "incident_date")
    return driving.with_pre_incident_driving(
        incidents.filter(all_not_null("policy_id", "incident_date")), book.readings
    )


def uncovered_driving(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find policies whose vehicle was driven outside the coverage period."""
    book = open_book(spark, source_dir)
    return driving.find_uncovered_driving(book.latest_policies, book.readings)


def risk_score_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute claim frequency per risk score decile to measure how well the score predicts claims."""
    book = open_book(spark, source_dir)
    return risk.compute_risk_score_lift(
        book.latest_policies, book.latest_claims, book.readings
    )


def credible_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute risk scores from plausible miles, shrinking low-mileage scores toward the portfolio average."""
    return risk.compute_credibility_weighted_scores(
        open_book(spark, source_dir).readings
    )


def approx_speed_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate speed quantiles per month and policy type."""
    book = open_book(spark, source_dir)
    return driving.estimate_speed_quantiles(book.latest_policies, book.readings)


def approx_reporting_policies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of distinct policies reporting telematics per day and over the trailing thirty days."""
    return driving.estimate_reporting_policies(open_book(spark, source_dir).readings)


def heavy_telematics_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find policy IDs that are hot keys in a month of the telematics feed, such as fleets or faulty devices."""
    return driving.find_hot_keys(open_book(spark, source_dir).readings, "policy_id")


def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build one profile per customer, without double counting from join fan-out."""
    book = open_book(spark, source_dir)
    return customers.summary(
        book.dimension,
        book.latest_policies,
        book.latest_claims,
        book.payouts,
        book.readings,
    )


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each customer ID to its master ID, following re-registrations and name changes transitively."""
    return customers.resolve_customer_identities(open_book(spark, source_dir).customers)


def linked_customer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find groups of customers connected by shared vehicles or addresses, with their claims."""
    book = open_book(spark, source_dir)
    return customers.find_linked_customer_groups(
        book.customers, book.latest_policies, book.latest_claims
    )
