"""Tests for replaying archived records to the landing zone as JSON Lines. All records are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from motorbook.plans import refresh
from motorbook.plans.queries import landed_archive
from motorbook.sources import landing
from motorbook.sources.feeds import FEEDS, TELEMATICS, read_archive
from tests.support import assert_same_rows, stopped_before_commit


def records(spark, feed, start: int, stop: int):
    columns = [(F.col("id") % 997).cast("string").alias(field) for field in feed.fields]
    return spark.range(start, stop, numPartitions=1).select(
        *columns, F.timestamp_micros("id").alias("landed_at")
    )


def get_file_sizes(landing_dir) -> list[int]:
    return [path.stat().st_size for path in landing_dir.glob("*/part-*")]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    archive_dir = tmp_path_factory.mktemp("archive")
    for feed in FEEDS.values():
        records(spark, feed, 0, 2000).write.parquet(
            f"{archive_dir}/{feed.archive_table}.parquet"
        )
    return str(archive_dir)


def test_records_round_trip_through_compressed_files_with_line_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "LINES_PER_FILE", 2000)
    readings_df = records(spark, TELEMATICS, 0, 5000)
    landing.write_landing_records(readings_df, str(tmp_path), TELEMATICS)
    assert (
        len(get_file_sizes(tmp_path)) == 3 and sum(get_file_sizes(tmp_path)) < 30 * 5000
    )
    assert_same_rows(
        landing.read_landing(spark, str(tmp_path), TELEMATICS), readings_df
    )


def test_archive_replay_compresses_and_preserves_all_feeds(spark, archive):
    with landed_archive(spark, archive) as landing_dir:
        assert 0 < sum(get_file_sizes(Path(landing_dir))) < 30 * 2000 * len(FEEDS)
        for feed in FEEDS.values():
            assert_same_rows(
                landing.read_landing(spark, landing_dir, feed),
                read_archive(spark, archive, feed),
            )


def test_interrupted_build_resumes_from_compressed_files(spark, archive, warehouse):
    with landed_archive(spark, archive, [TELEMATICS]) as landing_dir:
        with stopped_before_commit("bronze_iot_telematics"):
            refresh.full_refresh(
                spark, landing_dir, warehouse.root, tables=["bronze_iot_telematics"]
            )
        assert refresh.resume_build(spark, warehouse.root) == ["bronze_iot_telematics"]
        assert 0 < sum(get_file_sizes(Path(landing_dir))) < 30 * 2000
    assert warehouse.read("bronze_iot_telematics").count() == 2000
