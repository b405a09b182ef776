"""Registry of the twelve tables, with their descriptions, dependencies and build functions."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from motorbook.layers import bronze, gold, silver
from motorbook.sources.feeds import (
    CLAIMS,
    CUSTOMERS,
    PAYOUTS,
    POLICIES,
    TELEMATICS,
    Feed,
)


@dataclass(frozen=True)
class TableSpec:
    """The definition of one table.

    `build` receives the feed's records or the `inputs` tables as positional arguments, and the run's values for
    `settings` as keyword arguments. The sum of the `measure` column is the table's control total.
    """

    build: Callable[..., DataFrame]
    layer: str
    comment: str
    feed: Feed | None = None
    inputs: tuple[str, ...] = ()
    settings: tuple[str, ...] = ()
    measure: str | None = None


# In topological order: each table must be listed after its inputs.
TABLES = {
    "bronze_customers": TableSpec(
        bronze.bronze_customers,
        "bronze",
        "Every delivered customer record, typed, with its parsed address and quality flags",
        feed=CUSTOMERS,
        settings=("strict_address",),
    ),
    "bronze_policies": TableSpec(
        bronze.bronze_policies,
        "bronze",
        "Every delivered policy term, typed, with flags for repeats, bad amounts and bad dates",
        feed=POLICIES,
    ),
    "bronze_claims": TableSpec(
        bronze.bronze_claims,
        "bronze",
        "Every delivered claim, typed and upper-cased, with quality flags",
        feed=CLAIMS,
        settings=("repair_incident_dates",),
    ),
    "bronze_payouts": TableSpec(
        bronze.bronze_payouts,
        "bronze",
        "Every payment and recovery on a claim, typed, with quality flags",
        feed=PAYOUTS,
    ),
    "bronze_iot_telematics": TableSpec(
        bronze.bronze_iot_telematics,
        "bronze",
        "Every reading sent by a vehicle's device, typed, with quality flags",
        feed=TELEMATICS,
    ),
    "dim_customers": TableSpec(
        silver.dim_customers,
        "silver",
        "One row per version of a customer, with the period in which it was valid",
        inputs=("bronze_customers",),
    ),
    "fact_policy_risk_profile": TableSpec(
        silver.fact_policy_risk_profile,
        "silver",
        "Policies with their current holder and a risk score from their vehicle's readings",
        inputs=("bronze_policies", "bronze_iot_telematics", "dim_customers"),
        measure="risk_score",
    ),
    "fact_claims_lifecycle": TableSpec(
        silver.fact_claims_lifecycle,
        "silver",
        "Claims with their policy, their payments, their status and whether they were covered",
        inputs=("bronze_claims", "bronze_payouts", "fact_policy_risk_profile"),
        measure="total_amount_paid",
    ),
    "kpi_loss_ratio": TableSpec(
        gold.kpi_loss_ratio,
        "gold",
        "Paid and reserved claims as a percentage of premiums, per month",
        inputs=("fact_policy_risk_profile", "fact_claims_lifecycle"),
        measure="loss_ratio_percentage",
    ),
    "kpi_claim_processing_lag": TableSpec(
        gold.kpi_claim_processing_lag,
        "gold",
        "Days from filing to last payment of closed claims, per filing month",
        inputs=("fact_claims_lifecycle",),
        measure="total_claims_processed",
    ),
    "kpi_premium_leakage_analysis": TableSpec(
        gold.kpi_premium_leakage_analysis,
        "gold",
        "Active high-risk policies that are priced too low, with the shortfall",
        inputs=("fact_policy_risk_profile", "dim_customers"),
        settings=("as_of", "percentile_error"),
        measure="premium_leakage_amount",
    ),
    "kpi_frequency_severity": TableSpec(
        gold.kpi_frequency_severity,
        "gold",
        "How often covered claims occur and how large they are, per month and policy type",
        inputs=("fact_policy_risk_profile", "fact_claims_lifecycle"),
        settings=("percentile_error",),
        measure="claims_per_1000_policies",
    ),
}

BRONZE_TABLES = {spec.feed: name for name, spec in TABLES.items() if spec.feed}


def with_upstream(names: Iterable[str]) -> list[str]:
    """Return the given tables and all their upstream dependencies, in build order."""
    required_tables = _validate_table_names(names)
    for name in reversed(TABLES):
        if name in required_tables:
            required_tables.update(TABLES[name].inputs)
    return [name for name in TABLES if name in required_tables]


def with_downstream(names: Iterable[str]) -> list[str]:
    """Return the given tables and all their downstream dependents, in build order."""
    affected_tables = _validate_table_names(names)
    for name, spec in TABLES.items():
        if affected_tables.intersection(spec.inputs):
            affected_tables.add(name)
    return [name for name in TABLES if name in affected_tables]


def _validate_table_names(names: Iterable[str]) -> set[str]:
    names = set(names)
    if unknown := names - TABLES.keys():
        raise ValueError(f"Unknown tables: {', '.join(sorted(unknown))}")
    return names
