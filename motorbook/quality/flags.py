"""Monitor and enforce the bronze quality flags."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorbook.functions.common import month_start, concat_true_condition_names
from motorbook.operators.frames import union_all
from motorbook.plans.tables import BRONZE_TABLES, TABLES
from motorbook.session import parallel_map
from motorbook.sources.feeds import Feed
from motorbook.sources.warehouse import Warehouse

FAILURE_FLAG_PREFIX = "invalid_"
FLAG_PREFIXES = (FAILURE_FLAG_PREFIX, "is_duplicate_", "has_overlapping_")


def _get_flag_columns(df: DataFrame, prefixes: str | tuple[str, ...]) -> list[str]:
    return [
        name
        for name, dtype in df.dtypes
        if dtype == "boolean" and name.startswith(prefixes)
    ]


def flag_summary(bronze_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the true, false and null values of each flag by table and landing month."""

    def summarise_table(name: str, df: DataFrame) -> DataFrame:
        flag_counts = [
            F.struct(
                F.lit(flag).alias("flag_name"),
                F.col("landed_month"),
                F.count_if(flag).alias("true_count"),
                F.count_if(~F.col(flag)).alias("false_count"),
                F.count_if(F.isnull(flag)).alias("null_count"),
                (F.count_if(flag) / F.count("*")).alias("true_share"),
            )
            for flag in _get_flag_columns(df, FLAG_PREFIXES)
        ]
        by_month = df.withColumn("landed_month", month_start("landed_at")).groupBy(
            "landed_month"
        )
        return by_month.agg(F.array(*flag_counts).alias("flags")).select(
            F.lit(name).alias("table_name"), F.inline("flags")
        )

    return union_all(summarise_table(name, df) for name, df in bronze_tables.items())


def write_clean_and_quarantine(
    raw_df: DataFrame, feed: Feed, warehouse: Warehouse
) -> None:
    """Overwrite `clean_<feed>` and `quarantine_<feed>` in a single pass over the feed.

    A row is quarantined if any of its `invalid_*` flags is true. It is stored with the names of those flags
    and its original raw values so that it can be corrected.
    """
    bronze_df = TABLES[BRONZE_TABLES[feed]].build(
        raw_df.withColumn("original", F.struct(*feed.fields))
    )
    reasons = concat_true_condition_names(
        {
            flag: F.col(flag)
            for flag in _get_flag_columns(bronze_df, FAILURE_FLAG_PREFIX)
        }
    )
    is_invalid = F.col("reasons") != ""
    checked_df = bronze_df.withColumn("reasons", reasons).withColumn(
        "original", F.when(is_invalid, F.col("original"))
    )
    clean_table = warehouse.table(
        f"clean_{feed.name}", f"Bronze {feed.name} that pass every quality rule"
    )
    quarantine_table = warehouse.table(
        f"quarantine_{feed.name}",
        f"Bronze {feed.name} that fail, with their original text",
    )
    columns_by_table = {
        clean_table: bronze_df.drop("original").columns,
        quarantine_table: checked_df.columns,
    }
    warehouse.route(
        checked_df,
        F.when(is_invalid, quarantine_table.name).otherwise(clean_table.name),
        columns_by_table,
    )


def enforce_rules(
    read_raw: Callable[[Feed], DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Split all five feeds into clean and quarantine tables, and count the stored rows by table and failure reasons."""

    def split_feed(feed: Feed) -> DataFrame:
        write_clean_and_quarantine(read_raw(feed), feed, warehouse)
        clean_df = warehouse.read(f"clean_{feed.name}").select(
            F.lit("").alias("reasons"), F.lit("clean")
        )
        quarantine_df = warehouse.read(f"quarantine_{feed.name}").select(
            "reasons", F.lit("quarantine")
        )
        return (
            clean_df.union(quarantine_df)
            .toDF("reasons", "destination")
            .withColumn("table_name", F.lit(BRONZE_TABLES[feed]))
        )

    routed_df = union_all(parallel_map(warehouse.spark, split_feed, BRONZE_TABLES))
    return routed_df.groupBy("table_name", "reasons", "destination").agg(
        F.count("*").alias("row_count")
    )
