"""Silver layer: the customer dimension and the two fact tables.

Bronze flags are propagated but not enforced: duplicate policies and claims are retained and fan out in joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorbook.functions.common import (
    normalize_text,
    positive_or_null,
    zero_if_null,
    all_not_null,
)
from motorbook.functions.rules import (
    UNKNOWN,
    has_valid_credit_score,
    is_covered,
    lifecycle_status,
)
from motorbook.layers.rollups import (
    RISK_COLUMNS,
    aggregate_driving_totals,
    payout_rollup,
    with_risk_columns,
)
from motorbook.operators.dedup import keep_latest
from motorbook.operators.frames import rename_conflicting_columns, select_named
from motorbook.operators.joins import skew_join
from motorbook.operators.key_filter import prefilter_by_keys
from motorbook.operators.ordered import has_large_group, with_scd2_validity
from motorbook.sources.feeds import ADDRESS_FIELDS, POLICIES

ADDRESS_COLUMNS = ("street", "city", "state", "zip_code")
DETAIL_COLUMNS = (*ADDRESS_COLUMNS, "credit_score", "occupation_clean")
VERSION_COLUMNS = ("customer_id", "name", "dob", *DETAIL_COLUMNS, "valid_from")
# Deduplication key: records that match on these columns are the same person, regardless of customer ID.
PERSON_KEY = ("clean_name", "dob")
# In the claims fact table these names are reserved for policy columns, even if a source adds them to its claims.
_POLICY_COLUMNS = (
    *POLICIES.attributes,
    *VERSION_COLUMNS,
    "valid_to",
    "is_current",
    *RISK_COLUMNS,
)
_CLAIM_MEASURES = ("total_amount_paid", "last_payment_date", "is_valid_claim")


def with_clean_name(customers: DataFrame) -> DataFrame:
    return customers.withColumn("clean_name", normalize_text("name"))


def clean_customer_versions(customers: DataFrame) -> DataFrame:
    """Clean customer records and drop null names. `valid_from` falls back to `dob` if `updated_at` is null."""
    text_columns = {
        name: F.col("address_struct")[field]
        for name, field in zip(ADDRESS_COLUMNS, ADDRESS_FIELDS)
    }
    text_columns["occupation_clean"] = F.initcap(F.trim("occupation"))
    cleaned = {
        name: F.coalesce(column, F.lit(UNKNOWN))
        for name, column in text_columns.items()
    }
    cleaned["credit_score"] = F.when(has_valid_credit_score(), F.col("credit_score"))
    cleaned["valid_from"] = F.coalesce("updated_at", F.col("dob").cast("timestamp"))
    return (
        customers.filter(all_not_null("name"))
        .withColumns(cleaned)
        .select(*VERSION_COLUMNS)
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version per `PERSON_KEY`. History is retained only where a name or birth date changed."""
    normalized = with_clean_name(versions)
    deduplicated = keep_latest(
        normalized,
        PERSON_KEY,
        "valid_from",
        ["customer_id", "name"],
        costly_ties=DETAIL_COLUMNS,
    )
    return deduplicated.select(*VERSION_COLUMNS)


def build_customer_history(versions: DataFrame) -> DataFrame:
    """Deduplicate versions and assign SCD Type 2 validity intervals per customer ID."""
    is_skewed = has_large_group(versions, ["customer_id"])
    return with_scd2_validity(
        get_latest_versions(versions), ["customer_id"], ["name", "dob"], is_skewed
    )


def dim_customers(customers: DataFrame) -> DataFrame:
    """Build the cleaned, deduplicated customer dimension with SCD Type 2 history."""
    return build_customer_history(clean_customer_versions(customers))


def get_current_customers(dimension: DataFrame) -> DataFrame:
    """Return the current (open-ended) versions. A customer with multiple undated versions has multiple rows."""
    return dimension.filter("is_current")


def fact_policy_risk_profile(
    policies: DataFrame, readings: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Join each policy row to its driving risk and to every current version of its policyholder.

    Policies with no matching customer are dropped. Readings are aggregated to one row per policy before any join.
    """
    return build_risk_profile_from_totals(
        policies, aggregate_driving_totals(readings), dimension
    )


def build_risk_profile_from_totals(
    policies: DataFrame, driving_totals: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Build `fact_policy_risk_profile` from pre-aggregated readings."""
    customer_columns = dimension.drop("customer_id").columns
    reserved_columns = [
        *customer_columns,
        *driving_totals.drop("policy_id").columns,
        *RISK_COLUMNS,
    ]
    policies = rename_conflicting_columns(policies, reserved_columns, "policy_")
    cleaned = policies.withColumns(
        {
            column: positive_or_null(column)
            for column in ("premium_amount", "coverage_limit")
        }
    )
    scored = with_risk_columns(skew_join(cleaned, driving_totals, ["policy_id"]))
    joined = skew_join(
        scored, get_current_customers(dimension), ["customer_id"], "inner"
    )
    return select_named(joined, [*policies.columns, *customer_columns, *RISK_COLUMNS])


def fact_claims_lifecycle(
    claims: DataFrame, payouts: DataFrame, policy_facts: DataFrame
) -> DataFrame:
    """Join each claim row to its payment totals and every matching policy row, then derive status and coverage.

    Claims with no matching policy are dropped. Payments are joined first, while the rows are still narrow.
    """
    return build_lifecycle_from_totals(claims, payout_rollup(payouts), policy_facts)


def build_lifecycle_from_totals(
    claims: DataFrame, payout_totals: DataFrame, policy_facts: DataFrame
) -> DataFrame:
    """`fact_claims_lifecycle`, for payments that are summarised already."""
    claims = rename_conflicting_columns(
        claims, [*_POLICY_COLUMNS, *_CLAIM_MEASURES], "claim_"
    )
    reserved_columns = [*claims.drop("policy_id").columns, *_CLAIM_MEASURES]
    candidate_policies = prefilter_by_keys(policy_facts, claims.select("policy_id"))
    policies = rename_conflicting_columns(
        candidate_policies.drop("landed_at"), reserved_columns, "policy_"
    )
    payments = payout_totals.select(
        "claim_id", "total_amount_paid", "last_payment_date"
    )
    joined = skew_join(
        skew_join(claims, payments, ["claim_id"]), policies, ["policy_id"], "inner"
    )
    enriched = joined.withColumns(
        {
            "status": lifecycle_status(),
            "total_amount_paid": zero_if_null("total_amount_paid"),
            "is_valid_claim": is_covered(),
        }
    )
    return select_named(
        enriched,
        [*claims.columns, *policies.drop("policy_id").columns, *_CLAIM_MEASURES],
    )
