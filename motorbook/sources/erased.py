"""The erasure log, which prevents records with erased IDs from being re-ingested into a warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorbook.operators.joins import anti_join, skew_join
from motorbook.sources.feeds import (
    CLAIMS,
    CUSTOMERS,
    PAYOUTS,
    POLICIES,
    TELEMATICS,
    Feed,
)
from motorbook.sources.warehouse import Table, Warehouse

# The ID column that links each feed's records to their owner.
OWNER_ID_COLUMNS = {
    CUSTOMERS: "customer_id",
    POLICIES: "customer_id",
    CLAIMS: "policy_id",
    TELEMATICS: "policy_id",
    PAYOUTS: "claim_id",
}


def erasure_log(warehouse: Warehouse) -> Table:
    """Return the erasure log table, with columns `id_name` (e.g. "policy_id") and `id`."""
    return warehouse.table(
        "erased_ids",
        "The ids of erased customers, and of the policies and claims erased with them",
    )


def erased_ids(warehouse: Warehouse, id_name: str) -> DataFrame:
    return (
        erasure_log(warehouse)
        .read()
        .filter(F.col("id_name") == id_name)
        .select(F.col("id").alias(id_name))
    )


def drop_erased_records(
    records: DataFrame, feed: Feed, warehouse: Warehouse
) -> DataFrame:
    if not erasure_log(warehouse).exists:
        return records
    ids = erased_ids(warehouse, OWNER_ID_COLUMNS[feed])
    return (
        skew_join(records, ids, ids.columns, "left_anti")
        if records.isStreaming
        else anti_join(records, ids)
    )
