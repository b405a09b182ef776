"""The book of business used by the reports: typed feeds, latest records, and the dimension and fact tables."""

from collections.abc import Callable
from datetime import date, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorbook.layers import bronze, rollups, silver
from motorbook.plans.refresh import has_builds, get_last_build
from motorbook.plans.tables import BRONZE_TABLES, TABLES
from motorbook.session import configure
from motorbook.sources.feeds import (
    CLAIMS,
    CUSTOMERS,
    PAYOUTS,
    POLICIES,
    TELEMATICS,
    Feed,
    read_archive,
)
from motorbook.sources.warehouse import Warehouse

# Default as-of date for the predefined reports: the last day of the business year.
YEAR_END = date(2025, 12, 31)


class Book:
    """Lazy views over one set of raw feeds.

    No intermediate results are materialized, so Spark reads and parses only the feeds and columns a report uses.
    """

    def __init__(self, read_raw: Callable[[Feed], DataFrame]):
        self.raw = read_raw

    def as_known_at(self, cutoff: datetime) -> "Book":
        """Return a point-in-time book containing only the records that landed before `cutoff`."""
        return Book(lambda feed: self.raw(feed).filter(F.col("landed_at") < cutoff))

    def typed(self, feed: Feed) -> DataFrame:
        """Return the feed's declared fields as typed columns, plus `landed_at`."""
        return bronze.FEED_PARSERS[feed](self.raw(feed))

    def flagged(self, feed: Feed) -> DataFrame:
        """Return the feed's bronze table, including its quality flags."""
        return TABLES[BRONZE_TABLES[feed]].build(self.raw(feed))

    @cached_property
    def customers(self) -> DataFrame:
        return self.typed(CUSTOMERS)

    @cached_property
    def policies(self) -> DataFrame:
        return self.typed(POLICIES)

    @cached_property
    def claims(self) -> DataFrame:
        return self.typed(CLAIMS)

    @cached_property
    def payouts(self) -> DataFrame:
        return self.typed(PAYOUTS)

    @cached_property
    def readings(self) -> DataFrame:
        return self.typed(TELEMATICS)

    @cached_property
    def latest_policies(self) -> DataFrame:
        return rollups.latest_policies(self.policies)

    @cached_property
    def latest_claims(self) -> DataFrame:
        return rollups.latest_claims(self.claims)

    @cached_property
    def dimension(self) -> DataFrame:
        return silver.dim_customers(self.customers)

    @cached_property
    def policy_facts(self) -> DataFrame:
        return silver.fact_policy_risk_profile(
            self.policies, self.readings, self.dimension
        )

    @cached_property
    def claim_facts(self) -> DataFrame:
        return silver.fact_claims_lifecycle(
            self.claims, self.payouts, self.policy_facts
        )


class StoredBook(Book):
    """A `Book` backed by the tables of a completed build, so reports avoid repeating the parsing and joins."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            partial(get_last_build(warehouse.spark, warehouse.root).read, warehouse)
        )
        self._warehouse = warehouse

    def typed(self, feed: Feed) -> DataFrame:
        derived_columns = ["address_struct"] if feed == CUSTOMERS else []
        return self.flagged(feed).select(*feed.fields, "landed_at", *derived_columns)

    def flagged(self, feed: Feed) -> DataFrame:
        return self._warehouse.read(BRONZE_TABLES[feed])

    @cached_property
    def dimension(self) -> DataFrame:
        return self._warehouse.read("dim_customers")

    @cached_property
    def policy_facts(self) -> DataFrame:
        return self._warehouse.read("fact_policy_risk_profile")

    @cached_property
    def claim_facts(self) -> DataFrame:
        return self._warehouse.read("fact_claims_lifecycle")


def open_book(spark: SparkSession, source_dir: str) -> Book:
    """Open the book in `source_dir`, which is either a build's output directory or an archive of the raw feeds."""
    if has_builds(configure(spark), source_dir):
        return StoredBook(Warehouse(spark, source_dir))
    return Book(partial(read_archive, spark, source_dir))
