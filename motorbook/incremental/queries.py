"""Predefined backfills that replay an archive through the incremental jobs in landing order."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorbook.functions.common import all_not_null
from motorbook.incremental import upserts
from motorbook.incremental.erasure import erase_former_customers
from motorbook.operators.frames import union_all
from motorbook.plans import refresh
from motorbook.plans.book import YEAR_END, open_book
from motorbook.plans.tables import TABLES, with_upstream
from motorbook.session import materialize
from motorbook.sources.feeds import (
    CLAIMS,
    CUSTOMERS,
    FEEDS,
    PAYOUTS,
    POLICIES,
    TELEMATICS,
    Feed,
    read_archive,
)
from motorbook.sources.warehouse import BatchJob, Warehouse

HALF_YEAR_CLOSE = datetime(2025, 7, 1, tzinfo=timezone.utc)
RETENTION_DATE = date(2024, 7, 1)


def get_landing_year_filters(*dfs: DataFrame) -> dict[int, Column]:
    """Map each landing year found in the DataFrames to its filter predicate, oldest first."""
    landed_at = F.col("landed_at")
    years = (
        union_all(df.select(F.year(landed_at).alias("year")) for df in dfs)
        .distinct()
        .collect()
    )

    def get_year_start(year: int) -> Column:
        return F.make_date(F.lit(year), F.lit(1), F.lit(1))

    return {
        year: (landed_at >= get_year_start(year))
        & (landed_at < get_year_start(year + 1))
        for (year,) in sorted(years)
    }


def backfill_by_year(raw: DataFrame, merge_batch: BatchJob) -> Warehouse:
    """Merge the records into a new warehouse, one batch per landing year, using the year as the batch id."""
    warehouse = Warehouse.scratch(raw.sparkSession)
    # Run one batch even for an empty archive so that the tables are created.
    for year, year_filter in (
        get_landing_year_filters(raw) or {1970: F.lit(True)}
    ).items():
        merge_batch(warehouse, raw.filter(year_filter), year)
    return warehouse


def dim_customers_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer dimension by merging yearly batches in order."""
    return backfill_by_year(
        open_book(spark, source_dir).raw(CUSTOMERS), upserts.merge_customers
    ).read("dim_customers")


def policies_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest record for each policy by upserting yearly batches in order."""
    return backfill_by_year(
        open_book(spark, source_dir).raw(POLICIES), upserts.upsert_policies
    ).read("latest_policies")


def claims_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest record for each claim by upserting yearly batches in order."""
    return backfill_by_year(
        open_book(spark, source_dir).raw(CLAIMS), upserts.upsert_claims
    ).read("latest_claims")


def customer_erasure(
    spark: SparkSession, archive_dir: str, retention_date: date = RETENTION_DATE
) -> DataFrame:
    """Compare medallion tables before and after erasing customers whose last policy ended before `retention_date`."""
    warehouse = _create_empty_warehouse(spark, archive_dir)
    refresh.rebuild(warehouse, TABLES)
    counts_before = materialize(
        refresh.row_counts(spark, warehouse.root).selectExpr(
            "table_name", "row_count AS rows_before"
        )
    )
    erase_former_customers(warehouse, retention_date)
    return counts_before.join(
        refresh.compute_control_totals(warehouse).withColumnRenamed(
            "row_count", "rows_after"
        ),
        "table_name",
    )


def _create_empty_warehouse(spark: SparkSession, archive_dir: str) -> Warehouse:
    """Create a warehouse with no tables, configured with the year-end as-of date and exact percentiles."""
    warehouse = Warehouse.scratch(spark)
    refresh.full_refresh(
        spark,
        archive_dir,
        warehouse.root,
        YEAR_END,
        0,
        input_format="parquet",
        tables=[],
    )
    return warehouse
