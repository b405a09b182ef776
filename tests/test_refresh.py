"""Tests for building the twelve tables from landing directories. The malformed records are synthetic."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from motorbook.layers.bronze import bronze_policies
from motorbook.plans import refresh
from motorbook.plans.book import YEAR_END
from motorbook.plans.queries import landed_archive, landing_to_loss_ratio
from motorbook.plans.tables import with_downstream
from motorbook.quality import queries as quality
from motorbook.sources import landing
from motorbook.sources.feeds import PAYOUTS, POLICIES
from motorbook.sources.warehouse import Warehouse
from motorbook.streaming.context import StreamContext, run
from tests.support import assert_same_rows, get_final_plan, stopped_before_commit


def write_landing_file(landing_dir: Path, feed: str, *lines: str) -> None:
    (landing_dir / feed).mkdir(parents=True, exist_ok=True)
    (landing_dir / feed / "delivery.json").write_text("\n".join(lines))


def folders(warehouse: Warehouse) -> dict[str, dict]:
    return {table.name: table.folders for table in warehouse.tables()}


@pytest.fixture(scope="module")
def built(spark, awkward_dir):
    """Yield a warehouse whose initial build was interrupted before committing the risk profile, then resumed."""
    warehouse = Warehouse.scratch(spark)
    with landed_archive(spark, awkward_dir) as landing_dir:
        with stopped_before_commit("fact_policy_risk_profile"):
            refresh.full_refresh(
                spark, landing_dir, warehouse.root, YEAR_END, 0, database="built"
            )
        committed_folders = folders(warehouse)
        assert refresh.resume_build(spark, warehouse.root) == with_downstream(
            ["fact_policy_risk_profile"]
        )
        assert (
            len(committed_folders) == 6
            and committed_folders.items() <= folders(warehouse).items()
        )
        yield warehouse


def test_preserves_unknown_fields_and_corrupt_records(spark, warehouse, tmp_path):
    write_landing_file(
        tmp_path,
        "customers",
        '{"customer_id": "C1", "name": "Ana", "address": {"state": "QA", "zip": 7}}',
    )
    write_landing_file(
        tmp_path,
        "policies",
        '{"policy_id": "P1", "customer_id": "C1", "state": "sold", "a.b": 1}',
        "{cut",
    )
    claim = '{"claim_id": 1, "policy_id": "P1", "Claim_ID": [1], "a.b": 2, "incident_date": "02-15-2024"}'
    write_landing_file(tmp_path, "claims", claim, " ", '{"claim_id": "L2"} junk')
    write_landing_file(tmp_path, "payouts")
    write_landing_file(tmp_path, "iot_telematics", "[{}, {}]")
    tables = ["fact_claims_lifecycle"]
    refresh.full_refresh(
        spark, str(tmp_path), warehouse.root, tables=tables, repair_incident_dates=True
    )

    claims_df = warehouse.read("bronze_claims").select(
        "claim_id", "extra_Claim_ID", "corrupt_record"
    )
    assert_same_rows(
        claims_df, [("1", "[1]", None), (None, None, '{"claim_id": "L2"} junk')]
    )
    assert_same_rows(
        warehouse.read("bronze_iot_telematics").select("corrupt_record"),
        [("[{}, {}]",)],
    )
    facts_df = warehouse.read(*tables).select(
        "state", "policy_state", "`a.b`", "`policy_a.b`", "incident_date"
    )
    assert_same_rows(facts_df, [("QA", "sold", "2", "1", date(2024, 2, 15))])


@pytest.mark.parametrize(
    "others", [[], ["{cut"], ['{"note": 1}']], ids=["clean", "broken", "drifted"]
)
def test_batch_and_stream_parse_identically_regardless_of_other_records(
    spark, warehouse, tmp_path, others
):
    cases = {
        '{"claim_id": 1.50, "amount_paid": 1e3, "landed_at": "2024-01-01 00:00:00.000001"}\r': (
            "1.50",
            "1e3",
        ),
        '{"claim_id": [ 1.50 ], "amount_paid": -0}': ("[1.50]", "-0"),
        '{"claim_id": 1,\r"claim_id": "é\\n", "amount_paid": true}': ("é\n", "true"),
    }
    write_landing_file(tmp_path, "payouts", *cases, " \t", *others)
    context = StreamContext(str(tmp_path), warehouse)
    run(
        lambda context: [
            context.append(context.records(PAYOUTS), "all", ""),
            *context.keep_unparsed(PAYOUTS),
        ],
        context,
    )
    batch_dfs = [
        landing.read_landing(spark, str(tmp_path), PAYOUTS, with_unknown)
        for with_unknown in (False, True)
    ]
    for df in (*batch_dfs, warehouse.read("all")):
        assert_same_rows(
            df.select("claim_id", "amount_paid"),
            [*cases.values(), *[(None, None)] * len(others)],
        )
        assert (
            df.filter("landed_at = TIMESTAMP '2024-01-01 00:00:00.000001'").count() == 1
        )
    unparsed_df = warehouse.read("unparsed_payouts").selectExpr(
        "coalesce(whole_record, corrupt_record)"
    )
    assert_same_rows(unparsed_df, [(line,) for line in others])


def test_adds_column_for_each_unknown_field(spark, tmp_path):
    write_landing_file(
        tmp_path,
        "payouts",
        *[f'{{"field{number:03}": {number}.0}}' for number in range(300)],
    )
    df = landing.read_landing(spark, str(tmp_path), PAYOUTS, with_unknown=True).drop(
        *PAYOUTS.fields, "landed_at"
    )
    assert df.columns == [f"field{number:03}" for number in range(300)]
    assert_same_rows(
        df,
        [
            [f"{row}.0" if row == column else None for column in range(300)]
            for row in range(300)
        ],
    )


def test_counts_duplicates_without_rescanning_landing_files(spark, tmp_path):
    write_landing_file(
        tmp_path,
        "policies",
        '{"policy_id": "P1"}',
        '{"policy_id": "P1", "note": 1}',
        "{cut",
    )
    plan = get_final_plan(
        bronze_policies(
            landing.read_landing(spark, str(tmp_path), POLICIES, with_unknown=True)
        )
    )
    assert "FileScan parquet" in plan and "FileScan text" not in plan
