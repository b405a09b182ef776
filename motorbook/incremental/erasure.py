"""Erase former customers from every stored layer once their retention period has expired.

Ids are written to the erasure log before any rows are deleted. This lets the next run complete an interrupted erasure,
and lets later refreshes and batches filter out records with the logged ids.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorbook.functions.common import all_not_null
from motorbook.incremental.medallion import require_no_stopped_batch
from motorbook.layers.bronze import DUPLICATE_FLAGS
from motorbook.operators.dedup import flag_duplicates
from motorbook.operators.frames import select_named, union_all
from motorbook.operators.joins import anti_join, skew_join
from motorbook.plans.refresh import (
    write_in_dependency_order,
    get_last_build,
    get_pending_tables,
)
from motorbook.plans.tables import TABLES
from motorbook.session import parallel_map, materialize, scratch_scope
from motorbook.sources.erased import erased_ids, erasure_log, drop_erased_records
from motorbook.sources.files import Journal
from motorbook.sources.warehouse import Table, Warehouse

# Tables outside the twelve medallion tables are erased by the first of these id columns that they have.
_ID_NAMES = ("customer_id", "policy_id", "claim_id")


def erase_former_customers(warehouse: Warehouse, retention_date: date) -> list[str]:
    """Erase customers whose policies all ended before `retention_date`, along with records linked only to them.

    Returns the folders that may still contain erased records and must be removed manually: old versions written by
    other runs, which this library never deletes, and the tables of running streams. Source data is never modified.
    """
    require_no_stopped_batch(warehouse)
    if get_pending_tables(warehouse, get_last_build(warehouse.spark, warehouse.root)):
        raise RuntimeError("The last build was stopped; resume it first.")
    _apply_erasure_log(warehouse)
    with scratch_scope():
        ids_to_erase = materialize(
            find_ids_to_erase(
                warehouse.read("bronze_policies"),
                warehouse.read("bronze_claims"),
                retention_date,
            )
        )
        log = erasure_log(warehouse)
        if not (log.exists and ids_to_erase.isEmpty()):
            log.append(ids_to_erase, (log.last_batch or 0) + 1)
    _apply_erasure_log(warehouse)
    stream_folders = [
        table.folders["stream"]
        for table in warehouse.tables()
        if "stream" in table.folders
    ]
    return warehouse.unused_folders() + [
        warehouse.folder(folder).full_path for folder in stream_folders
    ]


def find_ids_to_erase(
    policies: DataFrame, claims: DataFrame, retention_date: date
) -> DataFrame:
    """Return `id_name` and `id` for customers past retention, and for the policies and claims linked only to them."""

    def find_keys_where_all(df: DataFrame, key: str, condition: Column) -> DataFrame:
        all_rows_match = F.bool_and(F.coalesce(condition, F.lit(False))).alias("due")
        return materialize(
            df.filter(all_not_null(key)).groupBy(key).agg(all_rows_match).filter("due")
        )

    policies = policies.select("policy_id", "customer_id", "end_date")
    claims = claims.select("claim_id", "policy_id")
    expired_ids = {
        "customer_id": find_keys_where_all(
            policies, "customer_id", F.col("end_date") < retention_date
        )
    }
    expired_ids["policy_id"] = find_keys_where_all(
        skew_join(policies, expired_ids["customer_id"], ["customer_id"]),
        "policy_id",
        F.col("due"),
    )
    expired_ids["claim_id"] = find_keys_where_all(
        skew_join(claims, expired_ids["policy_id"], ["policy_id"]),
        "claim_id",
        F.col("due"),
    )
    return union_all(
        ids.select(F.lit(name).alias("id_name"), F.col(name).alias("id"))
        for name, ids in expired_ids.items()
    )


def _apply_erasure_log(warehouse: Warehouse) -> None:
    """Delete the logged ids from all tables, unless the latest log batch has already been applied."""
    journal = Journal(warehouse.spark, f"{warehouse.root}/_erasures")
    last_log_batch = erasure_log(warehouse).last_batch
    if journal.last.get("through") == last_log_batch:
        return
    build = get_last_build(warehouse.spark, warehouse.root)
    tables = {table.name: table for table in warehouse.tables()}

    def rewrite_table(name: str) -> None:
        spec = TABLES[name]
        if spec.feed:
            df = retained_df = drop_erased_records(
                tables[name].read(), spec.feed, warehouse
            )
            for flag, keys in DUPLICATE_FLAGS[spec.feed].items():
                df = flag_duplicates(df.drop(flag), keys, flag, among=retained_df)
            tables[name].replace(select_named(df, retained_df.columns))
        else:
            tables[name].replace(build.compute(name, *map(warehouse.read, spec.inputs)))

    def delete_erased_rows(table: Table) -> None:
        id_column = next(
            (name for name in _ID_NAMES if name in table.schema.names), None
        )
        if id_column and "stream" not in table.folders:
            table.replace(anti_join(table.read(), erased_ids(warehouse, id_column)))

    write_in_dependency_order(
        warehouse.spark, rewrite_table, tables.keys() & TABLES.keys()
    )
    with scratch_scope():
        parallel_map(
            warehouse.spark,
            delete_erased_rows,
            [table for name, table in tables.items() if name not in TABLES],
        )
    warehouse.remove_own_old_versions()
    journal.append({"through": last_log_batch})
