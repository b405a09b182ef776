"""Tests for incremental merges: late-arriving versions, replays and interruptions. All personal data is synthetic."""

import gzip
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from motorbook.incremental import upserts
from motorbook.intake import lines, load_once
from motorbook.layers.bronze import bronze_claims
from motorbook.sources.feeds import CLAIMS, CUSTOMERS, FEEDS
from motorbook.sources.landing import read_lines
from tests.support import (
    assert_same_rows,
    make_raw_df,
    create_isolated_session,
    stopped_before_commit,
    utc,
)


def test_late_and_reassigned_versions_update_scd2_history(spark, warehouse):
    def merge_batch(batch_id: int, *versions: tuple[str, str, int]) -> None:
        records = [
            {"customer_id": key, "name": name, "updated_at": str(year)}
            for key, name, year in versions
        ]
        upserts.merge_customers(
            warehouse, make_raw_df(spark, CUSTOMERS, records), batch_id
        )

    def read_history():
        return warehouse.read("dim_customers").select(
            "customer_id", "name", F.year("valid_to")
        )

    merge_batch(0, ("C1", "Ana", 2020), ("C1", "Ana Ro", 2024))
    merge_batch(1, ("C1", "Ana Vel", 2022))
    assert_same_rows(
        read_history(),
        [("C1", "Ana", 2022), ("C1", "Ana Vel", 2024), ("C1", "Ana Ro", None)],
    )
    for _ in range(2):
        merge_batch(2, ("C2", "ANA RO", 2025))
    assert list(warehouse.table("dim_customers").folders) == [
        "all",
        "patch 1",
        "patch 2",
    ]
    assert_same_rows(
        read_history(),
        [("C1", "Ana", 2022), ("C1", "Ana Vel", None), ("C2", "ANA RO", None)],
    )


def test_retried_upsert_does_not_duplicate_claims_or_rejects(spark, warehouse):
    closed_claim = {
        "claim_id": "L1",
        "status": "closed",
        "landed_at": utc("2024-05-01"),
    }
    open_claim = {
        "claim_id": "L1",
        "status": "open",
        "claim_amount": "50",
        "landed_at": utc("2024-01-01"),
    }
    upserts.upsert_claims(warehouse, make_raw_df(spark, CLAIMS, [closed_claim]), 0)
    late_batch_df = make_raw_df(spark, CLAIMS, [open_claim, {"status": "no id"}])
    with stopped_before_commit("latest_claims"):
        upserts.upsert_claims(warehouse, late_batch_df, 1)
    upserts.upsert_claims(warehouse, late_batch_df, 1)
    latest_df = warehouse.read("latest_claims").select(
        "status", "claim_amount", "first_landed_at"
    )
    assert_same_rows(latest_df, [("CLOSED", None, datetime(2024, 1, 1))])
    assert_same_rows(warehouse.read("rejected_claims").select("status"), [("no id",)])


def ingest_claims(warehouse, raw, batch_id):
    upserts.add_to_bronze(warehouse, CLAIMS, bronze_claims(raw), batch_id)


@pytest.mark.parametrize(
    ("merge", "feed", "name"),
    [
        (upserts.upsert_claims, CLAIMS, "latest_claims"),
        (ingest_claims, CLAIMS, "bronze_claims"),
        (upserts.merge_customers, CUSTOMERS, "dim_customers"),
    ],
)
def test_small_batch_writes_small_patch_to_large_table(
    spark, warehouse, merge, feed, name
):
    def generate_records(start: int, stop: int):
        """Generate skewed records, a third of which are duplicates sharing one hot key."""
        value = F.when(F.col("id") % 3 == 0, "hot").otherwise(
            F.concat(F.lit("n"), "id")
        )
        columns = [value.alias(field) for field in feed.fields]
        return spark.range(start, stop).select(
            *columns, F.lit(utc("2024-01-01")).alias("landed_at")
        )

    merge(warehouse, generate_records(0, 150_000), 0)
    folders_before = warehouse.table(name).folders
    merge(warehouse, generate_records(149_985, 150_015), 1)
    [(_, patch_dir)] = warehouse.table(name).folders.items() ^ folders_before.items()
    assert (
        spark.read.parquet(f"{warehouse.root}/{patch_dir}").count() <= 50
        and warehouse.read(name).count() > 100_000
    )


def test_interrupted_load_resumes_and_is_idempotent(spark, warehouse, awkward_dir):
    lines_df = read_lines(spark, awkward_dir)
    with stopped_before_commit("landed_claims"):
        load_once.load_new_files(lines_df, warehouse)
    load_once.load_new_files(lines_df, warehouse)
    folders_before = {table.name: table.folders for table in warehouse.tables()}
    ledger_df = load_once.load_new_files(lines_df, warehouse)

    assert folders_before == {table.name: table.folders for table in warehouse.tables()}
    for folder, rows_loaded in ledger_df.groupBy("folder").sum("rows_loaded").collect():
        table = load_once.get_record_table(
            warehouse, folder if folder in FEEDS else load_once.OTHER_FOLDERS
        )
        assert table.read().count() == rows_loaded > 0


def test_load_does_not_read_files_already_in_ledger(spark, warehouse, tmp_path):
    feed_dir = tmp_path / "landing" / "claims"
    feed_dir.mkdir(parents=True)
    (feed_dir / "old.json.gz").write_bytes(gzip.compress(b'{"claim_id": "L1"}'))
    with stopped_before_commit("landed_claims"):
        load_once.load_landing_folder(str(feed_dir.parent), warehouse)
    load_once.load_landing_folder(str(feed_dir.parent), warehouse)
    # Deliberately corrupt the file so that any attempt to read it fails.
    (feed_dir / "old.json.gz").write_bytes(b"not compressed")
    (feed_dir / "new [1] 50%+.json").write_text('{"claim_id": "L2"}')
    for _ in range(2):
        assert (
            load_once.load_landing_folder(str(feed_dir.parent), warehouse).count() == 2
        )
    assert_same_rows(
        warehouse.read("landed_claims").select("claim_id"), [("L1",), ("L2",)]
    )


def test_lines_are_accepted_or_quarantined_exactly_once_across_reruns(
    spark, warehouse, awkward_dir, tmp_path
):
    lines_df = read_lines(spark, awkward_dir)
    lines.quarantine_invalid_lines(
        lines_df.filter("line_no % 2 = 0"), str(tmp_path / "accepted"), warehouse
    )
    for _ in range(2):
        rejected_df = lines.quarantine_invalid_lines(
            lines_df, str(tmp_path / "accepted"), warehouse
        )
    accepted_df = spark.read.text([str(tmp_path / "accepted" / feed) for feed in FEEDS])
    assert_same_rows(
        rejected_df.select("line_text").union(accepted_df), lines_df.select("line_text")
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    texts = ["", *[f"line {i}" for i in range(300)], " "]
    files = [("claims", "a b+c.json"), ("claims", "d.json"), ("unknown", "d.json")]
    for folder, file_name in files:
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / file_name).write_text("\n".join(texts))
    small_split_session = create_isolated_session(
        spark, {"spark.sql.files.maxPartitionBytes": "700"}
    )
    assert_same_rows(
        read_lines(small_split_session, str(tmp_path)).drop("landed_at"),
        [
            (file_name, line_no, folder, text)
            for folder, file_name in files
            for line_no, text in enumerate(texts, 1)
        ],
    )
