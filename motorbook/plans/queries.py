"""Predefined builds over an archive. Each runs in a new workspace and returns the data it wrote.

A bronze table is built by replaying its feed into a landing directory as JSON Lines and ingesting it. A silver
or gold table is built together with all its upstream tables, which are loaded directly from the archive.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorbook.plans.book import YEAR_END
from motorbook.plans.refresh import full_refresh, refresh_feeds, row_counts
from motorbook.plans.tables import TABLES
from motorbook.session import parallel_map, new_scratch_path, temporary_workspace
from motorbook.sources.feeds import FEEDS, PAYOUTS, Feed, read_archive
from motorbook.sources.landing import (
    write_landing_lines,
    write_landing_records,
    read_lines,
)
from motorbook.sources.warehouse import Warehouse

# Catalog database where the tables of the latest predefined build are registered for inspection.
PREVIEW_DATABASE = "motorbook_preview"
LAST_QUARTER_START = datetime(2025, 10, 1, tzinfo=timezone.utc)


@contextmanager
def landed_archive(
    spark: SparkSession, archive_dir: str, feeds: Iterable[Feed] = FEEDS.values()
) -> Iterator[str]:
    """Yield a temporary landing directory containing the archived feeds replayed as JSON Lines."""
    with temporary_workspace(spark, "landing") as landing_dir:

        def replay_feed(feed: Feed) -> None:
            write_landing_records(
                read_archive(spark, archive_dir, feed, with_unknown=True),
                landing_dir,
                feed,
            )

        parallel_map(spark, replay_feed, feeds)
        yield landing_dir


def _build_table(
    spark: SparkSession,
    input_dir: str,
    input_format: str,
    name: str,
    as_of: date = YEAR_END,
) -> DataFrame:
    output_dir = new_scratch_path(spark, "warehouse")
    full_refresh(
        spark,
        input_dir,
        output_dir,
        as_of,
        input_format=input_format,
        database=PREVIEW_DATABASE,
        tables=[name],
    )
    return Warehouse(spark, output_dir).read(name)


def _build_bronze_table(spark: SparkSession, archive_dir: str, name: str) -> DataFrame:
    with landed_archive(spark, archive_dir, [TABLES[name].feed]) as landing_dir:
        return _build_table(spark, landing_dir, "json", name)


def bronze_customers(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the typed table of all customer records, with parsed addresses and quality flags."""
    return _build_bronze_table(spark, archive_dir, "bronze_customers")


def bronze_policies(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the typed table of all policy records, flagging duplicates, invalid amounts and invalid dates."""
    return _build_bronze_table(spark, archive_dir, "bronze_policies")


def bronze_claims(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the typed table of all claim records, upper-cased and with quality flags."""
    return _build_bronze_table(spark, archive_dir, "bronze_claims")


def bronze_payouts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the typed table of all payments, with quality flags."""
    return _build_bronze_table(spark, archive_dir, "bronze_payouts")


def bronze_iot_telematics(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the typed table of all telematics readings, with quality flags."""
    return _build_bronze_table(spark, archive_dir, "bronze_iot_telematics")


def dim_customers(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the cleaned, deduplicated customer dimension, with a validity period per version (SCD Type 2)."""
    return _build_table(spark, archive_dir, "parquet", "dim_customers")


def fact_policy_risk_profile(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the policy fact table, with each policy's current policyholder and driving risk."""
    return _build_table(spark, archive_dir, "parquet", "fact_policy_risk_profile")


def fact_claims_lifecycle(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the claim fact table, with each claim's policy, payments, status and whether it was covered."""
    return _build_table(spark, archive_dir, "parquet", "fact_claims_lifecycle")


def kpi_loss_ratio(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the monthly loss ratio: paid and reserved claims as a percentage of premiums."""
    return _build_table(spark, archive_dir, "parquet", "kpi_loss_ratio")


def kpi_claim_processing_lag(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the days from filing to last payment for closed claims, by filing month."""
    return _build_table(spark, archive_dir, "parquet", "kpi_claim_processing_lag")


def kpi_premium_leakage_analysis(
    spark: SparkSession, archive_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Find underpriced active high-risk policies, with the premium shortfall and a recommended action."""
    return _build_table(
        spark, archive_dir, "parquet", "kpi_premium_leakage_analysis", as_of
    )


def kpi_frequency_severity(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the frequency and severity of covered claims by month and policy type."""
    return _build_table(spark, archive_dir, "parquet", "kpi_frequency_severity")


def medallion_full_refresh(
    spark: SparkSession, archive_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Build all twelve tables from JSON Lines, with exact percentiles, and return their row counts."""
    output_dir = new_scratch_path(spark, "warehouse")
    with landed_archive(spark, archive_dir) as landing_dir:
        full_refresh(
            spark,
            landing_dir,
            output_dir,
            as_of,
            percentile_error=0,
            database=PREVIEW_DATABASE,
        )
    return row_counts(spark, output_dir)


def medallion_selective_refresh(
    spark: SparkSession,
    archive_dir: str,
    as_of: date = YEAR_END,
    new_since: datetime = LAST_QUARTER_START,
) -> DataFrame:
    """Build all tables without the latest payments, then land those payments and rebuild only the affected tables."""
    payouts = read_archive(spark, archive_dir, PAYOUTS)
    is_new = F.col("landed_at") >= new_since
    output_dir = new_scratch_path(spark, "warehouse")
    with landed_archive(
        spark, archive_dir, [feed for feed in FEEDS.values() if feed != PAYOUTS]
    ) as landing_dir:
        write_landing_records(payouts.filter(~is_new), landing_dir, PAYOUTS)
        full_refresh(
            spark,
            landing_dir,
            output_dir,
            as_of,
            percentile_error=0,
            database=PREVIEW_DATABASE,
        )
        counts_before = row_counts(spark, output_dir).select(
            "table_name", F.col("row_count").alias("rows_before")
        )

        write_landing_records(payouts.filter(is_new), landing_dir, PAYOUTS)
        rebuilt_tables = refresh_feeds(spark, output_dir, [PAYOUTS.name])
    action = (
        F.when(F.col("table_name").isin(rebuilt_tables), "rebuilt")
        .otherwise("kept")
        .alias("action")
    )
    counts = counts_before.join(row_counts(spark, output_dir), "table_name")
    return counts.select(
        "table_name", action, "rows_before", F.col("row_count").alias("rows_after")
    )


def landing_to_loss_ratio(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the monthly loss ratio from raw, partly malformed JSON Lines via the bronze and silver layers."""
    with temporary_workspace(spark, "landing") as landing_dir:
        write_landing_lines(read_lines(spark, archive_dir), landing_dir)
        return _build_table(spark, landing_dir, "json", "kpi_loss_ratio")
