"""Tests for streaming edge cases: late data, clock skew, bounded state, hot keys and restarts."""

import re
from datetime import datetime
from functools import partial
from itertools import product

import pytest

from motorbook import cli
from motorbook.sources.feeds import CLAIMS, PAYOUTS, TELEMATICS, Feed
from motorbook.sources.landing import write_landing_records
from motorbook.sources.warehouse import Warehouse
from motorbook.streaming import claims, telematics
from motorbook.streaming.context import StreamContext, run
from tests.support import assert_same_rows, make_raw_df, stopped_before_commit, utc


@pytest.fixture
def context(stream_session, tmp_path) -> StreamContext:
    return StreamContext(str(tmp_path), Warehouse.scratch(stream_session))


def deliver(context: StreamContext, feed: Feed, landed_at: str, *records: dict) -> None:
    landed_records = [record | {"landed_at": utc(landed_at)} for record in records]
    write_landing_records(
        make_raw_df(context.spark, feed, landed_records).coalesce(1),
        context.landing_dir,
        feed,
    )


def reading(time: str, **fields: str) -> dict:
    return {"policy_id": "P1", "timestamp": time, **fields}


def test_late_reading_merges_two_trips_despite_future_timestamp(context):
    timestamps = (
        "2024-01-01 10:00:00",
        "2024-01-01 11:00:00",
        "2024-01-01 11:30:01",
        "2036-01-01 00:00:00",
    )
    deliver(context, TELEMATICS, "2024-01-01 12:00", *map(reading, timestamps))
    deliver(context, TELEMATICS, "2024-01-02 10:30", reading("2024-01-02 10:30:00"))
    run(telematics.assemble_trips, context)
    deliver(
        context,
        TELEMATICS,
        "2024-01-02 10:30",
        reading("2024-01-01 10:30:00"),
        reading("2024-01-01 10:29:59"),
    )
    deliver(context, TELEMATICS, "2024-01-09 00:00", reading("2024-01-09 00:00:00"))
    run(telematics.assemble_trips, context)

    assert_same_rows(
        context.warehouse.read("trips").select("trip_start", "reading_count"),
        [
            (datetime(2024, 1, 1, 10), 3),
            (datetime(2024, 1, 1, 11, 30, 1), 1),
            (datetime(2024, 1, 2, 10, 30), 1),
        ],
    )
    assert_same_rows(
        context.warehouse.read("trips_rejects").select("reason"),
        [("future_time",), ("too_late",)],
    )


def test_deduplicates_across_batches_and_evicts_expired_state(context):
    deliver(
        context,
        TELEMATICS,
        "2024-01-01 11:00",
        reading("2024-01-01 10:00", speed="0", hard_braking_event="y"),
    )
    run(telematics.deduplicate_readings, context)
    duplicate = reading("01/01/2024 10:00:00", speed="-0.0", hard_braking_event="TRUE")
    deliver(context, TELEMATICS, "2024-01-02 10:00", duplicate)
    deliver(context, TELEMATICS, "2024-01-09 00:00", reading("2024-01-09 00:00:00"))
    dedup_query, _ = run(telematics.deduplicate_readings, context)

    assert context.warehouse.read("distinct_readings").count() == 2
    assert dedup_query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_interrupted_batch_is_applied_exactly_once(context):
    deliver(
        context,
        TELEMATICS,
        "2024-01-01 11:00",
        reading("2024-01-01 10:00:00", speed="30"),
    )
    run(telematics.track_hourly_driving, context)
    deliver(
        context,
        TELEMATICS,
        "2024-06-01 00:00",
        reading("2024-01-01 10:59:59", speed="90"),
    )
    with stopped_before_commit("hourly_driving"):
        run(telematics.track_hourly_driving, context)
    run(telematics.track_hourly_driving, context)
    hourly_df = context.warehouse.read("hourly_driving").select(
        *telematics.HOURLY_COLUMNS
    )
    assert_same_rows(hourly_df, [("P1", datetime(2024, 1, 1, 10), 2, 60.0, 90.0, 0, 1)])


def test_payout_matches_do_not_depend_on_which_feed_has_hot_key(context):
    paid_ids = ["claims", "payouts", "both", "neither"]
    job = partial(
        claims.match_payouts,
        busy_claims=["claims", "both"],
        busy_payouts=["payouts", "both", "unpaid"],
    )
    deliver(
        context,
        PAYOUTS,
        "2024-01-01",
        *[{"claim_id": key, "amount_paid": "1"} for key in (*paid_ids, None)],
    )
    deliver(
        context,
        CLAIMS,
        "2024-01-31",
        *[{"claim_id": key} for key in (*paid_ids, *paid_ids, "unpaid", None)],
    )
    run(job, context)
    deliver(
        context,
        PAYOUTS,
        "2024-03-31",
        *[{"claim_id": key, "amount_paid": "2"} for key in paid_ids],
    )
    deliver(
        context,
        PAYOUTS,
        "2024-03-31 00:00:01",
        {"claim_id": "unpaid", "amount_paid": "3"},
    )
    context.end_input()
    run(job, context)
    matches_df = context.warehouse.read(claims.MATCH_TABLE).select(
        "claim_id", "amount_paid"
    )
    assert_same_rows(
        matches_df,
        [*product(paid_ids, [1.0, 2.0])] * 2 + [("unpaid", None), (None, None)],
    )


@pytest.mark.parametrize("named_later", [False, True])
def test_cli_salts_hot_key_across_partitions(context, monkeypatch, named_later):
    def count_payout_state_partitions_and_keys() -> tuple[int, int]:
        state_reader = context.spark.read.format("statestore").option(
            "joinSide", "right"
        )
        state_df = state_reader.load(
            f"{context.warehouse.root}/_streams/{claims.MATCH_TABLE}"
        )
        return tuple(
            state_df.selectExpr(
                "count(DISTINCT partition_id)", "count(DISTINCT key)"
            ).first()
        )

    monkeypatch.setattr(cli, "build_session", lambda: context.spark)
    command = ["stream", "payout-matches", context.landing_dir, context.warehouse.root]
    deliver(context, CLAIMS, "2024-01-01", {"claim_id": "hot"})
    deliver(context, PAYOUTS, "2024-01-01", {"claim_id": "hot"})
    if named_later:
        cli.main(command)
        command += ["--busy-payouts", "hot"]
        cli.main(command)
    deliver(context, PAYOUTS, "2024-03-01", {"claim_id": "hot"})
    deliver(context, CLAIMS, "2024-09-01", {"claim_id": "hot"})
    deliver(context, PAYOUTS, "2024-09-01", *[{"claim_id": "hot"}] * 300)
    cli.main(command)
    num_partitions, num_state_keys = count_payout_state_partitions_and_keys()
    assert num_partitions == 2 and num_state_keys > claims.NUM_SALT_BUCKETS / 2
    matches_df = context.warehouse.read(claims.MATCH_TABLE).selectExpr(
        "month(claim_landed_at)", "month(payout_landed_at)"
    )
    assert_same_rows(matches_df, [(1, 1), (1, 3), *[(9, 9)] * 300])


def test_trip_readings_are_preaggregated_by_time_bucket_before_policy_shuffle(context):
    timestamps = [
        f"2024-01-01 {hour:02}:{minute:02}:00"
        for hour in (8, 9)
        for minute in range(60)
    ]
    deliver(context, TELEMATICS, "2024-01-01 12:00", *map(reading, timestamps))
    context.end_input()
    trips_query, _ = run(telematics.assemble_trips, context)
    assert_same_rows(context.warehouse.read("trips").select("reading_count"), [(120,)])
    plan = trips_query._jsq.explainInternal(False)
    assert re.search(
        r"hashpartitioning\(policy_id#\d+, \d+\).*MergingSessions.*hashpartitioning.*FLOOR",
        plan,
        re.S,
    )
    assert (
        "rocksdbSstFileSize"
        in trips_query.lastProgress["stateOperators"][0]["customMetrics"]
    )


def test_deduplication_bounds_state_size_and_preserves_distinct_values(context):
    ids = ["P1", "p1", "", "a,b\n", "é"]
    speeds = [None, "NaN", "-Infinity", "4.9e-324", "0.30000000000000004", "0.3"]
    combinations = list(product(ids, range(10), speeds, [None, "true", "false"]))
    records = [
        reading(
            f"2024-01-01 0{hour}:00:00.000001",
            policy_id=key,
            speed=speed,
            hard_braking_event=braking,
        )
        for key, hour, speed, braking in combinations
    ]
    for batch in (records[::2] * 2, records):
        deliver(context, TELEMATICS, "2024-01-01 12:00", *batch)
        dedup_query, _ = run(telematics.deduplicate_readings, context)

    expected = [
        (
            key,
            datetime(2024, 1, 1, hour, 0, 0, 1),
            speed and float(speed),
            None,
            braking and braking == "true",
        )
        for key, hour, speed, braking in combinations
    ]
    assert_same_rows(context.warehouse.read("distinct_readings"), expected)
    assert dedup_query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 16
