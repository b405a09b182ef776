"""Register stored tables and their comments in the Spark catalog for SQL access."""

from collections.abc import Mapping
from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Name suffixes of the external tables that back a table with patches.
TABLE_PARTS = ("base", "patches")

# Replacing a table is a non-atomic drop and create, so stop other threads from taking the name in between.
_REPLACE_LOCK = Lock()


def register_table(
    spark: SparkSession,
    database: str,
    root: str,
    table: str,
    comment: str,
    parts: Mapping[str, tuple[str, StructType]],
    query: str | None = None,
) -> None:
    """Register an external table with the "base" part's location and schema. Dropping it doesn't delete any files.

    If `query` is given, register one external table per part and a view over them. It references parts as `{part}`.
    """
    full_name = f"{database}.{table}"
    part_names = {part: f"{full_name}__{part}" for part in TABLE_PARTS}
    with _REPLACE_LOCK:
        if not spark.catalog.databaseExists(database):
            spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
                [database, f"{root}/_catalog"],
            )
        if _drop_table_or_view(spark, full_name, view_of=part_names["base"]) or query:
            for part_name in part_names.values():
                _drop_table_or_view(spark, part_name)
        for part, (location, schema) in parts.items():
            spark.catalog.createTable(
                part_names[part] if query else full_name,
                location,
                "parquet",
                schema,
                comment,
            )
        if query:
            escaped_comment = comment.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"CREATE VIEW {full_name} COMMENT '{escaped_comment}' AS {query.format(**part_names)}"
            )


def _drop_table_or_view(
    spark: SparkSession, name: str, view_of: str | None = None
) -> bool:
    """Drop an external table or a warehouse view, and return whether a view was dropped.

    A view belongs to a warehouse only if its backing table `view_of` exists.
    """
    if not spark.catalog.tableExists(name):
        return False
    table_type = spark.catalog.getTable(name).tableType
    is_warehouse_view = (
        table_type == "VIEW"
        and view_of is not None
        and spark.catalog.tableExists(view_of)
    )
    if table_type != "EXTERNAL" and not is_warehouse_view:
        raise ValueError(
            f"The catalog already has a {name} that doesn't belong to a warehouse."
        )
    spark.sql(f"DROP {'VIEW' if is_warehouse_view else 'TABLE'} IDENTIFIER(?)", [name])
    return is_warehouse_view
