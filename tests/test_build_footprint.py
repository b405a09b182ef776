"""Tests for a build's storage footprint. All records, including the malformed ones, are synthetic."""

import pyarrow.parquet as pq
import pytest

from motorbook.plans import refresh
from motorbook.plans.tables import BRONZE_TABLES, TABLES
from motorbook.session import materialize
from motorbook.sources import landing
from motorbook.sources.feeds import PAYOUTS, TELEMATICS
from tests.support import (
    assert_same_rows,
    get_final_plan,
    make_raw_df,
    create_isolated_session,
    stopped_before_commit,
)

PLAIN_LINES = [
    '{"claim_id": "L1", "amount_paid": 12.5, "landed_at": "2024-01-01 00:00:00.000001"}',
    '{"claim_id": 2}',
]
OTHER_LINES = [
    '{"claim_id": "é", "amount_paid": 1.50}',
    '{"Claim_ID": 1, "a.b": [2], "file_time": 3}',
    "{cut",
    " ",
]


def write_landing_file(landing_dir, file_name: str, lines: list[str]) -> None:
    (landing_dir / PAYOUTS.name).mkdir(exist_ok=True)
    (landing_dir / PAYOUTS.name / file_name).write_text("\n".join(lines))


def get_compression_codecs(df) -> set[str]:
    file_metadata = map(pq.read_metadata, df.inputFiles())
    return {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    }


@pytest.mark.parametrize("feed", [PAYOUTS, TELEMATICS], ids=lambda feed: feed.name)
def test_plain_lines_load_into_row_wise_table_without_materialization(
    spark, warehouse, tmp_path, monkeypatch, feed
):
    materialized_row_counts = []

    def materialize_spy(df, *args):
        materialized_df = materialize(df, *args)
        materialized_row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(landing, "materialize", materialize_spy)
    table_name = BRONZE_TABLES[feed]
    raw_df = make_raw_df(
        spark, feed, [{feed.key: key} for key in ["a", None] * 50 + ["é"]]
    )
    landing.write_landing_records(raw_df, str(tmp_path), feed)
    refresh.full_refresh(spark, str(tmp_path), warehouse.root, tables=[table_name])
    assert materialized_row_counts == [1]
    assert_same_rows(warehouse.read(table_name), TABLES[table_name].build(raw_df))


@pytest.mark.parametrize(
    "lines",
    [[], PLAIN_LINES, OTHER_LINES, (PLAIN_LINES + OTHER_LINES) * 2],
    ids=["none", "plain", "other", "mixed"],
)
def test_scan_matches_rows_and_schema_of_materialized_read(spark, tmp_path, lines):
    write_landing_file(tmp_path, "first.json", lines)
    scanned_df = landing.scan_landing(spark, str(tmp_path), PAYOUTS)
    materialized_df = landing.read_landing(
        spark, str(tmp_path), PAYOUTS, with_unknown=True
    )
    write_landing_file(tmp_path, "later.json", PLAIN_LINES)
    assert_same_rows(scanned_df, materialized_df)


def test_scan_parses_plain_lines_once(spark, tmp_path):
    write_landing_file(tmp_path, "first.json", PLAIN_LINES)
    bronze_df = TABLES["bronze_payouts"].build(
        landing.scan_landing(spark, str(tmp_path), PAYOUTS)
    )
    assert get_final_plan(bronze_df).count("from_json") == 1


def test_resumed_build_uses_zstd_and_does_not_rewrite_committed_tables(
    spark, warehouse, tmp_path
):
    for feed in (PAYOUTS, TELEMATICS):
        landing.write_landing_records(
            make_raw_df(spark, feed, [{feed.key: "a"}]), str(tmp_path), feed
        )
    committed, interrupted = tables = ["bronze_payouts", "bronze_iot_telematics"]
    snappy_session = create_isolated_session(
        spark, {"spark.sql.parquet.compression.codec": "snappy"}
    )
    with stopped_before_commit(interrupted):
        refresh.full_refresh(
            snappy_session, str(tmp_path), warehouse.root, tables=tables
        )
    assert refresh.resume_build(spark, warehouse.root) == [interrupted]
    assert get_compression_codecs(warehouse.read(committed)) == {
        "SNAPPY"
    } and get_compression_codecs(warehouse.read(interrupted)) == {"ZSTD"}
    assert_same_rows(warehouse.read(interrupted).select(TELEMATICS.key), [("a",)])


def test_materialized_feed_uses_zstd_compression(spark, tmp_path):
    write_landing_file(tmp_path, "first.json", PLAIN_LINES)
    assert get_compression_codecs(
        landing.read_landing(spark, str(tmp_path), PAYOUTS, with_unknown=True)
    ) == {"ZSTD"}
