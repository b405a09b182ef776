"""Customer reports: profiles, identity resolution, and groups linked by shared vehicles or addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorbook.functions.common import normalize_text, positive_or_null, all_not_null
from motorbook.layers.rollups import payout_rollup, compute_policy_risk
from motorbook.layers.silver import PERSON_KEY, with_clean_name
from motorbook.operators.components import (
    connected_components,
    link_by_shared_attributes,
)
from motorbook.operators.frames import with_column_no_pushdown, fill_zeros
from motorbook.operators.joins import skew_join


def summary(
    customer_dim: DataFrame,
    latest_policies: DataFrame,
    latest_claims: DataFrame,
    payouts: DataFrame,
    readings: DataFrame,
) -> DataFrame:
    """Return one row per customer with policy, premium, claim and payment totals and the maximum risk score.

    Payments, claims and policies are each pre-aggregated to their parent's key, so every join is one-to-one.
    This avoids double counting and hot keys.
    """
    claims_by_policy = (
        latest_claims.join(payout_rollup(payouts), "claim_id", "left")
        .groupBy("policy_id")
        .agg(F.count("*").alias("claims"), F.sum("total_amount_paid").alias("paid"))
    )
    customer_metrics = (
        latest_policies.join(claims_by_policy, "policy_id", "left")
        .join(compute_policy_risk(readings), "policy_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("policy_count"),
            F.count_distinct("vehicle_id").alias("vehicle_count"),
            F.min("start_date").alias("first_start_date"),
            F.sum(positive_or_null("premium_amount")).alias("total_premium"),
            F.sum("claims").alias("claim_count"),
            F.sum("paid").alias("total_paid"),
            F.max("risk_score").alias("max_risk_score"),
        )
    )
    customer_ids = (
        customer_dim.filter(all_not_null("customer_id"))
        .select("customer_id")
        .distinct()
    )
    return fill_zeros(
        customer_ids.join(customer_metrics, "customer_id", "left"),
        customer_metrics.drop("customer_id", "first_start_date").columns,
    )


def resolve_customer_identities(customers: DataFrame) -> DataFrame:
    """Map each customer id to the smallest id in its connected component, linking records by name and birth date."""
    named_customers = with_clean_name(customers).filter(F.col("clean_name") != "")
    components = connected_components(
        link_by_shared_attributes(named_customers, "customer_id", PERSON_KEY)
    )
    components_with_size = skew_join(
        components, components.groupBy("root").count(), ["root"]
    ).withColumnRenamed("node", "customer_id")
    customer_ids = (
        customers.filter(all_not_null("customer_id")).select("customer_id").distinct()
    )
    return customer_ids.join(components_with_size, "customer_id", "left").select(
        "customer_id",
        F.coalesce("root", "customer_id").alias("master_id"),
        F.coalesce("count", F.lit(1)).alias("cluster_size"),
    )


def find_linked_customer_groups(
    customers: DataFrame, latest_policies: DataFrame, latest_claims: DataFrame
) -> DataFrame:
    """Find groups of customers connected by shared vehicles or addresses, with their policy and claim totals."""
    address_fields = {
        field: normalize_text(F.col("address_struct")[field])
        for field in ("street", "zip")
    }
    customer_addresses = with_column_no_pushdown(
        customers,
        "home",
        F.struct(*[expr.alias(field) for field, expr in address_fields.items()]),
    )
    customer_addresses = customer_addresses.filter(
        (F.col("home.street") != "") & (F.col("home.zip") != "")
    )
    policies_with_vehicle = latest_policies.filter(F.col("vehicle_id") != "")
    address_edges = link_by_shared_attributes(
        customer_addresses.select("customer_id", "home.*"),
        "customer_id",
        list(address_fields),
    )
    components = connected_components(
        address_edges.unionByName(
            link_by_shared_attributes(
                policies_with_vehicle, "customer_id", ["vehicle_id"]
            )
        )
    )

    claims_by_policy = latest_claims.groupBy("policy_id").agg(
        F.count("*").alias("claim_count"),
        F.sum(positive_or_null("claim_amount")).alias("claimed_amount"),
    )
    metric_columns = ("policy_count", "claim_count", "claimed_amount")
    sum_exprs = [F.sum(name).alias(name) for name in metric_columns]
    policies = latest_policies.join(claims_by_policy, "policy_id", "left").withColumn(
        "policy_count", F.lit(1)
    )
    customer_metrics = policies.groupBy(F.col("customer_id").alias("node")).agg(
        *sum_exprs
    )
    grouped = components.join(customer_metrics, "node", "left").groupBy(
        F.col("root").alias("group_id")
    )
    return fill_zeros(
        grouped.agg(F.count("*").alias("customer_count"), *sum_exprs), metric_columns
    )
