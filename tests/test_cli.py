"""End-to-end tests for the command-line interface."""

import json

import pytest

from motorbook.cli import REPORTS, main
from motorbook.plans.queries import landed_archive
from motorbook.sources.feeds import CLAIMS, FEEDS
from motorbook.sources.warehouse import Warehouse
from tests.support import assert_same_rows


def test_build_merge_stream_and_report(
    spark, warehouse, awkward_dir, awkward_sql, capsys
):
    common_args = [awkward_dir, warehouse.root, "--input-format", "parquet"]
    main(["refresh", *common_args, "--tables", "bronze_payouts"])
    main(["resume", warehouse.root])
    main(["report", "payout_rollup", warehouse.root, "--output-dir", warehouse.root])
    assert_same_rows(
        warehouse.read("payout_rollup"), awkward_sql.result("payout_rollup")
    )

    main(["merge", "policies", *common_args, "--batch-id", "1"])
    with landed_archive(spark, awkward_dir, [CLAIMS]) as landing_dir:
        main(["stream", "claim-validation", landing_dir, warehouse.root])
    verdicts_df = (
        warehouse.read("accepted_claims")
        .union(warehouse.read("claims_for_review"))
        .select("verdict")
    )
    assert_same_rows(
        verdicts_df, awkward_sql.query("SELECT verdict FROM stream_claim_validation")
    )

    capsys.readouterr()
    main(["status", warehouse.root])
    listed_tables = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert (
        listed_tables == [table.name for table in warehouse.tables()]
        and "latest_policies" in listed_tables
    )


def test_load_skips_duplicate_file_with_different_name(spark, warehouse, tmp_path):
    feed_dir = tmp_path / "landing" / "payouts"
    feed_dir.mkdir(parents=True)
    for batch in ({"january": "L1"}, {"january-again": "L1", "february": "L2"}):
        for file_name, claim_id in batch.items():
            (feed_dir / file_name).write_text(f'{{"claim_id": "{claim_id}"}}\n')
        main(["load", str(feed_dir.parent), warehouse.root])
    loaded_df = warehouse.read("landed_payouts").select("file_name", "claim_id")
    assert_same_rows(loaded_df, [("january", "L1"), ("february", "L2")])


def test_help_lists_all_reports(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    assert REPORTS.keys() <= set(capsys.readouterr().out.split())


def test_report_rejects_unsupported_option(spark, awkward_dir):
    with pytest.raises(SystemExit, match="takes no as_of"):
        main(["report", "payout_rollup", awkward_dir, "--as-of", "2024-01-01"])


def test_quarantine_writes_accepted_lines_to_output_dir(spark, warehouse, awkward_dir):
    with pytest.raises(SystemExit, match="needs --output-dir"):
        main(["report", "landing_quarantine", awkward_dir])
    main(["report", "landing_quarantine", awkward_dir, "--output-dir", warehouse.root])
    assert warehouse.folder("accepted").names() == sorted(FEEDS)


def test_merge_preserves_undeclared_fields_and_corrupt_records(
    spark, warehouse, tmp_path
):
    (tmp_path / "claims").mkdir()
    # The second line is a synthetic truncated record.
    (tmp_path / "claims" / "batch.json").write_text(
        '{"claim_id": "L1", "channel": "app"}\n{cut'
    )
    main(["merge", "claims", str(tmp_path), warehouse.root, "--batch-id", "1"])
    bronze_df = warehouse.read("bronze_claims").select(
        "claim_id", "channel", "corrupt_record"
    )
    assert_same_rows(bronze_df, [("L1", "app", None), (None, None, "{cut")])
    assert warehouse.read("latest_claims").count() == 1


def test_published_tables_reflect_merges_and_erasure(
    spark, warehouse, tmp_path, capsys
):
    def create_landing_dir(name: str, end_date: str) -> str:
        """Write one synthetic customer with a policy, claim, payout and reading, and return the landing directory."""
        ids = dict.fromkeys(("customer_id", "policy_id", "claim_id", "name"), name)
        for feed in FEEDS.values():
            record = {
                field: (ids | {"end_date": end_date, "amount_paid": 5}).get(field)
                for field in feed.fields
            }
            (tmp_path / name / feed.name).mkdir(parents=True)
            (tmp_path / name / feed.name / "batch.json").write_text(
                json.dumps(record | {f"{name}.note": 1})
            )
        return str(tmp_path / name)

    def read_published_claims():
        return spark.table("daily.fact_claims_lifecycle").select(
            "claim_id", "total_amount_paid", "`new.note`"
        )

    old_dir = create_landing_dir("old", "2023-12-31")
    new_dir = create_landing_dir("new", "2026-12-31")
    main(
        [
            "refresh",
            old_dir,
            warehouse.root,
            "--database",
            "daily",
            "--tables",
            "fact_claims_lifecycle",
        ]
    )
    for feed in ("all", "payouts"):
        main(["merge", feed, new_dir, warehouse.root, "--batch-id", "1"])
    assert_same_rows(read_published_claims(), [("old", 5.0, None), ("new", 10.0, "1")])
    main(["erase", warehouse.root, "--retention-date", "2024-07-01"])
    assert_same_rows(read_published_claims(), [("new", 10.0, "1")])
    assert (
        capsys.readouterr().out.count("May still hold erased records")
        == len(warehouse.unused_folders())
        > 0
    )

    main(["load-typed", new_dir, str(tmp_path / "typed"), "--batch-id", "1"])
    assert ("new.note", "bigint") in Warehouse(spark, str(tmp_path / "typed")).read(
        "bronze_claims"
    ).dtypes
