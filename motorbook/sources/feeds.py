"""Definitions of the five feeds and a reader for their Parquet archive, which has one raw table per feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from motorbook.session import configure


@dataclass(frozen=True)
class Feed:
    """A feed's name (also its landing folder name) and declared fields, all of which are ingested as strings."""

    name: str
    fields: tuple[str, ...]

    @property
    def key(self) -> str:
        """The name of the required ID field."""
        return self.fields[0]

    @property
    def attributes(self) -> tuple[str, ...]:
        return self.fields[1:]

    @property
    def schema(self) -> str:
        """The DDL schema of the declared fields plus the `landed_at` timestamp."""
        return (
            "".join(f"{field} string, " for field in self.fields)
            + "landed_at timestamp"
        )

    @property
    def archive_table(self) -> str:
        return f"raw_{self.name}"


CUSTOMERS = Feed(
    "customers",
    (
        "customer_id",
        "name",
        "dob",
        "updated_at",
        "credit_score",
        "occupation",
        "address",
    ),
)
POLICIES = Feed(
    "policies",
    (
        "policy_id",
        "customer_id",
        "vehicle_id",
        "policy_type",
        "start_date",
        "end_date",
        "premium_amount",
        "coverage_limit",
    ),
)
CLAIMS = Feed(
    "claims",
    (
        "claim_id",
        "policy_id",
        "incident_date",
        "filed_date",
        "claim_amount",
        "status",
        "claim_type",
    ),
)
PAYOUTS = Feed("payouts", ("claim_id", "payment_date", "amount_paid", "payment_method"))
TELEMATICS = Feed(
    "telematics", ("policy_id", "timestamp", "speed", "mileage", "hard_braking_event")
)

FEEDS = {feed.name: feed for feed in (CUSTOMERS, POLICIES, CLAIMS, PAYOUTS, TELEMATICS)}
ADDRESS_FIELDS = ("street", "city", "state", "zip")


def read_archive(
    spark: SparkSession, archive_dir: str, feed: Feed, with_unknown: bool = False
) -> DataFrame:
    """Read a feed's archive: declared fields as strings, `landed_at` and, if `with_unknown`, any other columns."""
    path = f"{archive_dir}/{feed.archive_table}.parquet"
    return configure(spark).read.load(
        path, "parquet", None if with_unknown else feed.schema
    )
