"""Predefined data quality reports. `source_dir` is either a feed archive or a build's output directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from motorbook.operators.frames import union_all
from motorbook.plans.book import YEAR_END, open_book
from motorbook.plans.refresh import open_warehouse
from motorbook.plans.tables import BRONZE_TABLES
from motorbook.quality import flags, integrity, profiles, suspects, timeliness
from motorbook.sources.feeds import CLAIMS, CUSTOMERS, POLICIES
from motorbook.sources.warehouse import Warehouse


def date_format_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the formats in each date column, with counts of unparseable and ambiguous values."""
    return profiles.profile_date_formats(open_book(spark, source_dir).raw)


def timestamp_format_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the formats of customer update and telematics timestamps, and count values later than `landed_at`."""
    return profiles.profile_time_formats(open_book(spark, source_dir).raw)


def value_cast_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinguish missing from unparseable numbers and booleans, both of which become null in bronze."""
    return profiles.cast_audit(open_book(spark, source_dir).raw)


def address_strict_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten and validate every customer address, distinguishing malformed from incomplete addresses."""
    return profiles.validate_addresses(open_book(spark, source_dir).raw(CUSTOMERS))


def incident_date_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims whose incident date changes when month-first dash dates are read as month and day."""
    return profiles.incident_date_repairs(open_book(spark, source_dir).raw(CLAIMS))


def dq_flag_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a monthly scorecard of every bronze quality flag."""
    book = open_book(spark, source_dir)
    return flags.flag_summary(
        {name: book.flagged(feed) for feed, name in BRONZE_TABLES.items()}
    )


def dq_enforced_split(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid rows to clean tables and invalid rows to quarantine tables, and count them by failure reason."""
    warehouse = (
        open_warehouse(spark, output_dir) if output_dir else Warehouse.scratch(spark)
    )
    return flags.enforce_rules(open_book(spark, source_dir).raw, warehouse)


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find foreign keys with no match in the parent feed, whose rows the silver joins silently drop."""
    return integrity.find_orphan_keys(open_book(spark, source_dir).raw)


def duplicate_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate keys, distinguishing identical redeliveries from conflicting records."""
    book = open_book(spark, source_dir)
    return union_all(
        integrity.find_key_conflicts(book.typed(feed), feed)
        for feed in (CUSTOMERS, POLICIES, CLAIMS)
    )


def customer_dedup_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find customer ids merged into another id by deduplication, and count the policies orphaned as a result."""
    book = open_book(spark, source_dir)
    return integrity.dedup_audit(book.customers, book.policies)


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile row counts and amounts from bronze to silver, accounting for dropped rows and join fan-out."""
    book = open_book(spark, source_dir)
    return integrity.reconcile_layers(
        book.policies, book.claims, book.dimension, book.policy_facts, book.claim_facts
    )


def policy_true_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find pairs of policies with overlapping coverage periods for the same customer and vehicle."""
    return suspects.policy_overlaps(open_book(spark, source_dir).latest_policies)


def duplicate_payment_suspects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find payments that duplicate an earlier payment on the same claim within a week."""
    return suspects.repeated_payments(open_book(spark, source_dir).payouts)


def odometer_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find policies with odometer rollbacks or jumps, which distort their risk score."""
    return suspects.odometer_anomalies(open_book(spark, source_dir).readings)


def customer_fuzzy_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find customers with similar names and the same birth date, which exact-match deduplication misses."""
    return suspects.similar_customers(open_book(spark, source_dir).customers)


def feed_landing_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each feed's landing delay in days, by month."""
    return timeliness.landing_delay(open_book(spark, source_dir).typed)


def silent_devices(
    spark: SparkSession, source_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Find in-force policies whose telematics device has stopped reporting."""
    book = open_book(spark, source_dir)
    return timeliness.find_inactive_devices(book.latest_policies, book.readings, as_of)
