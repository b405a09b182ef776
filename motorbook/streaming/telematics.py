"""Streaming jobs for vehicle telematics readings.

Stateful event-time jobs only accept readings with a plausible timestamp: no later than the landing time and
at most one day before it. This stops a device whose clock reports 2036 from advancing the watermark past all
other readings. Jobs that must count every reading, however late, store their state in the target table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motorbook.analytics.driving import (
    TRIP_GAP_MINUTES,
    select_trip_columns,
    trip_segment_aggregates,
)
from motorbook.functions.common import all_not_null, non_negative_or_null
from motorbook.functions.rules import harsh_event_counts, is_speeding
from motorbook.incremental.upserts import add_driving
from motorbook.layers import bronze
from motorbook.operators.frames import with_column_no_pushdown, union_all
from motorbook.plans.tables import TABLES
from motorbook.session import cached
from motorbook.sources.feeds import TELEMATICS
from motorbook.sources.warehouse import Warehouse
from motorbook.streaming.context import LANDING_DISORDER_HOURS, StreamContext
from motorbook.streaming.copies import first_copies

MAX_DELAY_HOURS = 24
ALERT_WINDOW = "30 minutes"
ALERT_SLIDE = "10 minutes"
MIN_ALERT_EVENTS = 3
HOURLY_COLUMNS = (
    "policy_id",
    "hour_start",
    "reading_count",
    "avg_speed",
    "max_speed",
    "hard_braking_count",
    "speeding_events_count",
)


def ingest_readings(context: StreamContext) -> list[StreamingQuery]:
    """Append every reading, typed and flagged, to `bronze_iot_telematics`."""
    bronze_df = bronze.bronze_iot_telematics(context.records(TELEMATICS))
    ingest_query = context.append(
        bronze_df, "bronze_iot_telematics", TABLES["bronze_iot_telematics"].comment
    )
    return [ingest_query, *context.keep_unparsed(TELEMATICS)]


def deduplicate_readings(context: StreamContext) -> list[StreamingQuery]:
    """Deduplicate accepted readings into `distinct_readings`, keeping state only while duplicates can arrive."""
    deduplicated_df = first_copies(_apply_watermark(_read_accepted_readings(context)))
    return _append_with_rejects(
        context,
        deduplicated_df,
        "distinct_readings",
        "Timely readings without re-sent copies",
    )


def raise_alerts(context: StreamContext) -> list[StreamingQuery]:
    """Append finalized 30-minute sliding windows with at least three harsh events to `harsh_driving_alerts`."""
    harsh_events_df = _read_accepted_readings(context).filter(
        F.col("hard_braking_event") | is_speeding()
    )
    braking_count = F.col("hard_braking_count")
    speeding_count = F.col("speeding_events_count")
    window_bounds = [
        F.col("window")[bound].alias(f"window_{bound}") for bound in ("start", "end")
    ]
    alerts_df = (
        _distinct(union_all([harsh_events_df, context.end_marker("timestamp")]))
        .groupBy("policy_id", F.window("timestamp", ALERT_WINDOW, ALERT_SLIDE))
        .agg(*harsh_event_counts())
        .filter(braking_count + speeding_count >= MIN_ALERT_EVENTS)
        .select("policy_id", *window_bounds, braking_count, speeding_count)
    )
    return _append_with_rejects(
        context,
        alerts_df,
        "harsh_driving_alerts",
        "Half hours with repeated harsh driving",
    )


def assemble_trips(context: StreamContext) -> list[StreamingQuery]:
    """Append each trip to `trips` once no accepted reading can extend it or merge it with another trip.

    A time bucket as long as the session gap can't contain a session boundary. Readings are repartitioned by policy
    and bucket and pre-aggregated, so a policy's task receives one row per bucket regardless of fleet size.
    """
    sessions_df = (
        _distinct(
            union_all(
                [_read_accepted_readings(context), context.end_marker("timestamp")]
            )
        )
        .repartition(
            "policy_id", F.floor(F.unix_seconds("timestamp") / (TRIP_GAP_MINUTES * 60))
        )
        .groupBy(
            "policy_id", F.session_window("timestamp", f"{TRIP_GAP_MINUTES} minutes")
        )
        .agg(*trip_segment_aggregates())
    )
    return _append_with_rejects(
        context,
        select_trip_columns(sessions_df),
        "trips",
        "Finished trips with distance and harsh events",
    )


def track_policy_risk(context: StreamContext) -> list[StreamingQuery]:
    """Upsert each policy's risk score and category into `policy_risk`."""
    return [
        context.each_batch(
            bronze.type_readings(context.records(TELEMATICS)),
            "policy_risk",
            add_driving,
        )
    ]


def track_hourly_driving(
    context: StreamContext, partition_unit: str = "day"
) -> list[StreamingQuery]:
    """Upsert hourly aggregates into `hourly_driving`, correcting past hours when late readings arrive.

    The table is partitioned by `partition_unit`, and a micro-batch rewrites only the partitions it has readings for.
    """

    def upsert_batch(warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        partition_expr = f"unix_date(date(date_trunc('{partition_unit}', hour_start)))"
        table = warehouse.table(
            "hourly_driving",
            "Speeds and harsh events per policy and clock hour",
            partition_expr,
        )
        with cached(_aggregate_hourly_totals(bronze.type_readings(batch_df))) as totals:
            table.upsert_partitions(totals, _merge_hourly_totals, batch_id)

    return [
        context.each_batch(context.records(TELEMATICS), "hourly_driving", upsert_batch)
    ]


def _aggregate_hourly_totals(readings_df: DataFrame) -> DataFrame:
    speed = non_negative_or_null("speed")
    hourly_groups = bronze.filter_valid_readings(readings_df).groupBy(
        "policy_id", F.date_trunc("hour", "timestamp").alias("hour_start")
    )
    return hourly_groups.agg(
        F.count("*").alias("reading_count"),
        F.count(speed).alias("speed_count"),
        F.sum(speed).alias("speed_sum"),
        F.max(speed).alias("max_speed"),
        *harsh_event_counts(),
    )


def _merge_hourly_totals(totals: DataFrame) -> DataFrame:
    additive_columns = (
        "reading_count",
        "speed_count",
        "speed_sum",
        "hard_braking_count",
        "speeding_events_count",
    )
    hourly_df = totals.groupBy("policy_id", "hour_start").agg(
        *[F.sum(name).alias(name) for name in additive_columns],
        F.max("max_speed").alias("max_speed"),
    )
    return hourly_df.withColumn("avg_speed", F.try_divide("speed_sum", "speed_count"))


def rejection_reason() -> Column:
    """Return the reason a typed reading is rejected from event-time processing, or null if it is accepted."""
    event_time = F.col("timestamp")
    landed_at = F.col("landed_at")
    return (
        F.when(F.isnull("policy_id"), "no_policy")
        .when(event_time.isNull(), "unreadable_time")
        .when(event_time > landed_at, "future_time")
        .when(
            event_time < landed_at - F.expr(f"INTERVAL {MAX_DELAY_HOURS} HOURS"),
            "too_late",
        )
    )


def _read_with_rejection_reason(context: StreamContext) -> DataFrame:
    readings_df = bronze.type_readings(context.records(TELEMATICS))
    return with_column_no_pushdown(
        readings_df, "timestamp", F.col("timestamp")
    ).withColumn("reason", rejection_reason())


def _read_accepted_readings(context: StreamContext) -> DataFrame:
    return (
        _read_with_rejection_reason(context)
        .filter(F.isnull("reason"))
        .select(*TELEMATICS.fields)
    )


def _distinct(readings_df: DataFrame) -> DataFrame:
    """Deduplicate readings ahead of an event-time aggregation, which Spark doesn't allow after `first_copies`."""
    return _apply_watermark(readings_df).dropDuplicates()


def _apply_watermark(readings_df: DataFrame) -> DataFrame:
    # The state store compares keys bytewise, so add 0.0 to normalize -0.0 to 0.0.
    normalized_df = readings_df.withColumns(
        {name: F.col(name) + 0.0 for name in ("speed", "mileage")}
    )
    return normalized_df.withWatermark(
        "timestamp", f"{MAX_DELAY_HOURS + LANDING_DISORDER_HOURS} hours"
    )


def _append_with_rejects(
    context: StreamContext, df: DataFrame, table_name: str, comment: str
) -> list[StreamingQuery]:
    rejected_df = _read_with_rejection_reason(context).filter(all_not_null("reason"))
    return [
        context.append(df, table_name, comment),
        context.append(
            rejected_df,
            f"{table_name}_rejects",
            f"Readings that {table_name} didn't accept, and why",
        ),
    ]
