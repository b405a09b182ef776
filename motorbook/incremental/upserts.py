"""Merge a batch into a bronze table, the latest policies or claims, running totals, or the customer dimension."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorbook.functions.common import all_not_null
from motorbook.layers import bronze, rollups, silver
from motorbook.operators.frames import union_all
from motorbook.operators.joins import flag_matching_keys, semi_join
from motorbook.operators.key_filter import prefilter_by_keys
from motorbook.plans.tables import BRONZE_TABLES, TABLES
from motorbook.session import materialize, run_in_parallel
from motorbook.sources.erased import drop_erased_records
from motorbook.sources.feeds import CLAIMS, POLICIES, Feed
from motorbook.sources.warehouse import Table, Warehouse


def get_medallion_table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table(name, TABLES[name].comment)


def add_to_bronze(
    warehouse: Warehouse, feed: Feed, batch_df: DataFrame, batch_id: int
) -> None:
    """Append a batch to the feed's bronze table, keeping duplicate flags consistent across batches.

    A stored row is rewritten only when a flag for its id becomes true, so known duplicates cause no rewrite.
    """
    table = get_medallion_table(warehouse, BRONZE_TABLES[feed])
    flags = bronze.DUPLICATE_FLAGS[feed]
    if table.has_batch(batch_id) or not (flags and table.exists):
        return table.append(batch_df, batch_id)

    def update_duplicate_flags(df: DataFrame, other_df: DataFrame) -> DataFrame:
        flagged_df = df
        for flag, keys in flags.items():
            flagged_df = flag_matching_keys(
                flagged_df,
                prefilter_by_keys(other_df.select(*keys), df.select(*keys)),
                "_shared",
            )
            flagged_df = flagged_df.withColumn(
                flag, F.col(flag) | F.col("_shared")
            ).drop("_shared")
        return flagged_df

    batch_df = materialize(batch_df)
    unflagged_matches = [
        table.rows_with(batch_df.select(*keys)).filter(~F.col(flag))
        for flag, keys in flags.items()
    ]
    # With one flag, an unflagged row has a unique id. With several, rows that share its id must be rewritten too.
    affected_df = materialize(
        unflagged_matches[0]
        if len(flags) == 1
        else table.rows_with(union_all(unflagged_matches).select(feed.key))
    )
    table.amend(
        feed.key,
        affected_df,
        union_all(
            [
                update_duplicate_flags(affected_df, batch_df),
                update_duplicate_flags(batch_df, table.read()),
            ]
        ),
        batch_id,
    )


def upsert_policies(warehouse: Warehouse, raw: DataFrame, batch_id: int) -> None:
    """Upsert raw policies into `latest_policies`; records without an id go to `rejected_policies`."""
    _upsert(warehouse, POLICIES, rollups.latest_policies, raw, batch_id)


def upsert_claims(warehouse: Warehouse, raw: DataFrame, batch_id: int) -> None:
    """Upsert raw claims into `latest_claims`; records without an id go to `rejected_claims`."""
    _upsert(warehouse, CLAIMS, rollups.latest_claims, raw, batch_id)


def _upsert(
    warehouse: Warehouse,
    feed: Feed,
    deduplicate: Callable[[DataFrame], DataFrame],
    raw: DataFrame,
    batch_id: int,
) -> None:
    rejected_table = warehouse.table(
        f"rejected_{feed.name}", f"Delivered {feed.name} without an id, as they landed"
    )
    target_table = warehouse.table(
        f"latest_{feed.name}", f"The last delivery for each {feed.key}"
    )
    raw, has_key = drop_erased_records(raw, feed, warehouse), all_not_null(feed.key)
    valid_df = raw.filter(has_key).select(*feed.fields, "landed_at")
    run_in_parallel(
        warehouse.spark,
        lambda: target_table.upsert(
            feed.key, bronze.FEED_PARSERS[feed](valid_df), deduplicate, batch_id
        ),
        lambda: rejected_table.append(raw.filter(~has_key), batch_id),
    )


def get_policy_risk_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "policy_risk", "Running driving totals and risk per policy id"
    )


def get_claim_payments_table(warehouse: Warehouse) -> Table:
    return warehouse.table("claim_payments", "Running payment totals per claim id")


def add_driving(warehouse: Warehouse, readings: DataFrame, batch_id: int) -> None:
    """Merge typed readings into the running totals in `policy_risk`, without reprocessing earlier readings."""

    def merge_and_score(totals: DataFrame) -> DataFrame:
        return rollups.with_risk_columns(rollups.merge_driving_totals(totals))

    get_policy_risk_table(warehouse).upsert(
        "policy_id",
        rollups.aggregate_driving_totals(readings),
        merge_and_score,
        batch_id,
    )


def merge_payment_totals(
    warehouse: Warehouse, payouts: DataFrame, batch_id: int
) -> None:
    """Merge typed payments into the running totals in `claim_payments`, without reprocessing earlier payments."""
    totals = rollups.payout_rollup(payouts.filter(all_not_null("claim_id")))
    get_claim_payments_table(warehouse).upsert(
        "claim_id", totals, rollups.merge_payout_rollups, batch_id
    )


def merge_customers(warehouse: Warehouse, raw: DataFrame, batch_id: int) -> None:
    """Merge raw customer records into `dim_customers`. Versions may arrive out of order."""
    merge_customer_versions(warehouse, bronze.type_customers(raw), batch_id)


def merge_customer_versions(
    warehouse: Warehouse, customers: DataFrame, batch_id: int
) -> None:
    """Merge already typed customer records into the SCD Type 2 dimension `dim_customers`.

    No separate state is needed, because a version dropped by deduplication can never be selected again. A new
    version may supersede one stored under another customer id; the histories of both ids are then rebuilt,
    which closes, reopens and deletes versions as needed.
    """
    table = get_medallion_table(warehouse, "dim_customers")
    if table.has_batch(batch_id):
        return
    versions = materialize(silver.clean_customer_versions(customers))
    affected_df = None
    if table.exists:
        existing_df = silver.with_clean_name(table.read())
        incoming_df = silver.with_clean_name(versions)
        matched_df = semi_join(existing_df, incoming_df.select(*silver.PERSON_KEY))
        affected_df = materialize(
            table.rows_with(
                matched_df.select("customer_id").union(versions.select("customer_id"))
            )
        )
        versions = affected_df.select(*silver.VERSION_COLUMNS).unionByName(versions)
    table.amend(
        "customer_id", affected_df, silver.build_customer_history(versions), batch_id
    )
