"""Backfill queries that replay an archive through the streaming jobs and return each job's output table."""

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorbook.incremental.upserts import upsert_policies
from motorbook.layers.rollups import RISK_COLUMNS
from motorbook.operators.frames import union_all
from motorbook.session import temporary_workspace
from motorbook.sources.feeds import (
    CLAIMS,
    PAYOUTS,
    POLICIES,
    TELEMATICS,
    Feed,
    read_archive,
)
from motorbook.sources.landing import write_landing_records
from motorbook.sources.warehouse import Warehouse
from motorbook.streaming import claims, telematics
from motorbook.streaming.context import StreamContext, StreamJob, run

MIN_DELIVERIES = 3
# State is evicted only between micro-batches, so the delivery size bounds the state size.
ROWS_PER_DELIVERY = 1_000_000_000


def replay(
    job: StreamJob,
    feeds: Mapping[Feed, DataFrame],
    warehouse: Warehouse,
    rows_per_delivery: int = ROWS_PER_DELIVERY,
    file_format: str = "parquet",
) -> None:
    """Replay archived records through a streaming job, oldest first, in deliveries of roughly equal size.

    The job runs after each delivery and stops once it has caught up, so every restart resumes from its
    checkpoint. The last delivery signals the end of input, which closes all open windows.
    """
    landing_times = union_all(
        df.select(F.unix_seconds("landed_at").alias("second")) for df in feeds.values()
    )
    num_deliveries = max(
        MIN_DELIVERIES, math.ceil(landing_times.count() / rows_per_delivery)
    )
    probabilities = [i / num_deliveries for i in range(1, num_deliveries)]
    cutoffs = sorted(
        set(
            landing_times.approxQuantile("second", probabilities, 0.05 / num_deliveries)
        )
    )
    after_cutoff = [
        F.lit(True),
        *[
            F.col("landed_at") > F.timestamp_seconds(F.lit(int(cutoff)))
            for cutoff in cutoffs
        ],
        F.lit(False),
    ]
    with temporary_workspace(warehouse.spark, "landing") as landing_dir:
        context = StreamContext(landing_dir, warehouse, file_format=file_format)
        for i in range(len(cutoffs) + 1):
            for feed, df in feeds.items():
                write_landing_records(
                    df.filter(after_cutoff[i] & ~after_cutoff[i + 1]),
                    landing_dir,
                    feed,
                    file_format,
                )
            if i == len(cutoffs):
                context.end_input()
            run(job, context)


def _replay_feed(
    spark: SparkSession, archive_dir: str, job: StreamJob, feed: Feed, **options
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    replay(job, {feed: read_archive(spark, archive_dir, feed)}, warehouse, **options)
    return warehouse


def stream_bronze_telematics(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the bronze telematics table, ingested as a stream exactly once across restarts."""
    warehouse = _replay_feed(
        spark, archive_dir, telematics.ingest_readings, TELEMATICS, file_format="json"
    )
    return warehouse.read("bronze_iot_telematics")


def stream_telematics_dedup(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return deduplicated readings, excluding late data."""
    return _replay_feed(
        spark, archive_dir, telematics.deduplicate_readings, TELEMATICS
    ).read("distinct_readings")


def stream_hourly_driving(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return hourly driving metrics per policy, updated as late readings arrive."""
    # Each backfill delivery spans many months, so daily partitions would only create more small files.
    job = partial(telematics.track_hourly_driving, partition_unit="quarter")
    return (
        _replay_feed(spark, archive_dir, job, TELEMATICS)
        .read("hourly_driving")
        .select(*telematics.HOURLY_COLUMNS)
    )


def stream_harsh_driving_alerts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the 30-minute sliding windows in which a policy had three or more harsh driving events."""
    return _replay_feed(spark, archive_dir, telematics.raise_alerts, TELEMATICS).read(
        "harsh_driving_alerts"
    )


def stream_trip_sessions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Sessionize readings into trips, allowing them to arrive up to a day late."""
    return _replay_feed(spark, archive_dir, telematics.assemble_trips, TELEMATICS).read(
        "trips"
    )


def stream_policy_risk(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each policy's risk score and category, updated incrementally as readings arrive."""
    warehouse = _replay_feed(
        spark, archive_dir, telematics.track_policy_risk, TELEMATICS
    )
    return warehouse.read("policy_risk").select("policy_id", *RISK_COLUMNS)


def stream_bronze_claims(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the bronze claims table, ingested as a stream with the duplicate flag maintained across batches."""
    return _replay_feed(
        spark, archive_dir, claims.ingest_claims, CLAIMS, file_format="json"
    ).read("bronze_claims")


def stream_claim_validation(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return every incoming claim with its verdict from validation against the latest policies."""
    warehouse = Warehouse.scratch(spark)
    upsert_policies(warehouse, read_archive(spark, archive_dir, POLICIES), batch_id=0)
    replay(
        claims.validate_claims,
        {CLAIMS: read_archive(spark, archive_dir, CLAIMS)},
        warehouse,
    )
    validated_df = union_all(warehouse.read(name) for name in claims.VALIDATION_TABLES)
    return validated_df.select("claim_id", "policy_id", "landed_at", "verdict")


def stream_claim_payout_match(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return every claim record, left joined to the payments that landed from 30 days before to 60 days after it."""
    warehouse = Warehouse.scratch(spark)
    feeds = {feed: read_archive(spark, archive_dir, feed) for feed in (CLAIMS, PAYOUTS)}
    replay(claims.match_payouts, feeds, warehouse)
    return warehouse.read(claims.MATCH_TABLE)
