"""Integrity checks for rows dropped, merged or fanned out by the bronze-to-silver joins and deduplication."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorbook.functions.common import (
    positive_or_null,
    concat_true_condition_names,
    zero_if_null,
    all_not_null,
)
from motorbook.layers import silver
from motorbook.operators.frames import union_all
from motorbook.operators.joins import skew_join
from motorbook.plans.tables import BRONZE_TABLES
from motorbook.sources.feeds import (
    CLAIMS,
    CUSTOMERS,
    PAYOUTS,
    POLICIES,
    TELEMATICS,
    Feed,
)

# Maps each parent feed to the feeds that reference it by foreign key.
CHILD_FEEDS = {
    CUSTOMERS: (POLICIES,),
    POLICIES: (CLAIMS, TELEMATICS),
    CLAIMS: (PAYOUTS,),
}


def find_orphan_keys(read_raw: Callable[[Feed], DataFrame]) -> DataFrame:
    """Find foreign keys with no parent record, and any parent key that matches after trimming and upper-casing."""
    return union_all(
        _find_orphans_for_parent(read_raw, parent) for parent in CHILD_FEEDS
    )


def _find_orphans_for_parent(
    read_raw: Callable[[Feed], DataFrame], parent: Feed
) -> DataFrame:
    join_key = F.col(parent.key).alias("orphan_id")
    child_keys = union_all(
        read_raw(child).select(
            F.lit(child.archive_table).alias("child_table"), join_key, "landed_at"
        )
        for child in CHILD_FEEDS[parent]
    )
    key_counts = child_keys.groupBy("child_table", "orphan_id").agg(
        F.count("*").alias("row_count"), F.min("landed_at").alias("first_landed_at")
    )
    parent_keys = (
        read_raw(parent).filter(all_not_null(parent.key)).select(join_key).distinct()
    )
    normalized_id = F.upper(F.trim("orphan_id"))
    likely_matches = parent_keys.groupBy(normalized_id.alias("loose_id")).agg(
        F.min("orphan_id").alias("likely_id")
    )
    orphan_keys = key_counts.join(parent_keys, "orphan_id", "left_anti").withColumn(
        "loose_id", normalized_id
    )
    return skew_join(orphan_keys, likely_matches, ["loose_id"]).select(
        *key_counts.columns, "likely_id"
    )


def find_key_conflicts(typed_df: DataFrame, feed: Feed) -> DataFrame:
    """For each duplicate key, count its distinct records and list the columns with conflicting values."""
    variants = typed_df.filter(all_not_null(feed.key)).groupBy(*feed.fields).count()

    def has_conflict(field: str) -> Column:
        return (F.min(field) != F.max(field)) | F.count(field).between(
            1, F.count("*") - 1
        )

    key_stats = variants.groupBy(F.col(feed.key).alias("record_id")).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("variant_count"),
        concat_true_condition_names(
            {field: has_conflict(field) for field in feed.attributes}
        ).alias("conflicting_columns"),
    )
    return key_stats.filter(F.col("row_count") > 1).select(
        F.lit(BRONZE_TABLES[feed]).alias("table_name"), "*"
    )


def dedup_audit(customers: DataFrame, policies: DataFrame) -> DataFrame:
    """Find customer ids whose records were merged into another id with the same name and birth date.

    If all of an id's records were merged, its policies are orphaned: they match no customer and are dropped
    from the fact tables.
    """
    versions = silver.clean_customer_versions(customers)
    survivors = silver.with_clean_name(silver.get_latest_versions(versions)).select(
        *silver.PERSON_KEY, F.col("customer_id").alias("survivor_id")
    )
    by_person_and_id = (
        silver.with_clean_name(versions)
        .filter(all_not_null("customer_id"))
        .groupBy(*silver.PERSON_KEY, "customer_id")
    )
    merged_ids = (
        skew_join(
            by_person_and_id.count(),
            survivors,
            silver.PERSON_KEY,
            "inner",
            match_nulls=True,
        )
        .filter(~F.col("customer_id").eqNullSafe(F.col("survivor_id")))
        .groupBy("customer_id", "survivor_id")
        .agg(F.sum("count").alias("merged_rows"))
    )
    id_references = union_all(
        [
            survivors.select(
                F.col("survivor_id").alias("customer_id"), F.lit(True).alias("survives")
            ),
            policies.select("customer_id", F.lit(False).alias("survives")),
        ]
    )
    id_status = id_references.groupBy("customer_id").agg(
        F.bool_or("survives").alias("survives"), F.count("*").alias("policies")
    )
    return skew_join(merged_ids, id_status, ["customer_id"]).select(
        *merged_ids.columns,
        F.coalesce("survives", F.lit(False)).alias("still_present"),
        F.when(~F.col("survives"), F.col("policies"))
        .otherwise(0)
        .alias("stranded_policies"),
    )


def reconcile_layers(
    policies: DataFrame,
    claims: DataFrame,
    dim_customers: DataFrame,
    policy_facts: DataFrame,
    claim_facts: DataFrame,
) -> DataFrame:
    """Reconcile row counts and amounts between bronze and the fact tables: bronze - dropped + added = fact.

    Dropped and added rows are derived from the join keys, while the fact tables are counted separately, so the
    equation is an independent check on those tables.
    """
    current_customers = silver.get_current_customers(dim_customers)
    return union_all(
        [
            _reconcile_entity(
                "policies",
                policies,
                current_customers,
                "customer_id",
                policy_facts,
                positive_or_null("premium_amount"),
            ),
            _reconcile_entity(
                "claims",
                claims,
                policy_facts,
                "policy_id",
                claim_facts,
                F.col("claim_amount"),
            ),
        ]
    )


def _reconcile_entity(
    entity: str,
    bronze_df: DataFrame,
    parent_df: DataFrame,
    join_key: str,
    fact_df: DataFrame,
    amount: Column,
) -> DataFrame:
    joined_df = skew_join(
        bronze_df.select(join_key, amount.alias("amount")),
        parent_df.groupBy(join_key).count(),
        [join_key],
    )
    combined_df = union_all(
        [
            joined_df.select("amount", zero_if_null("count").alias("copies")),
            fact_df.select(amount.alias("amount")),
        ]
    )
    match_count = F.col("copies")
    # The number of times a row is counted in each stage; null if the stage does not apply to it.
    weights = {
        "bronze": F.when(match_count.isNotNull(), 1),
        "dropped": F.when(match_count == 0, 1),
        "added": F.when(match_count > 0, match_count - 1),
        "fact": F.when(match_count.isNull(), 1),
    }
    return combined_df.agg(
        F.lit(entity).alias("entity"),
        *[
            zero_if_null(F.sum(weight)).alias(f"{stage}_rows")
            for stage, weight in weights.items()
        ],
        *[
            zero_if_null(F.sum(weight * F.col("amount"))).alias(f"{stage}_amount")
            for stage, weight in weights.items()
        ],
    )
