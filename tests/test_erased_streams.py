"""Tests for restarting streams after an erasure. All records are synthetic."""

import json
from pathlib import Path

import pytest

from motorbook.sources.erased import erasure_log
from motorbook.sources.warehouse import Warehouse
from motorbook.streaming import claims, telematics
from motorbook.streaming.context import StreamContext, run
from tests.support import assert_same_rows


def write_landing_records(feed_dir: Path, minute: int, policy_ids: list[str]) -> None:
    """Write one record per policy, usable as a claim or a reading, with one undeclared field."""
    ts = f"2025-03-01 10:{minute:02d}:00"
    records = [
        {"policy_id": policy_id, "timestamp": ts, "landed_at": ts, "note": "new"}
        for policy_id in policy_ids
    ]
    feed_dir.mkdir(parents=True, exist_ok=True)
    (feed_dir / f"{minute}.json").write_text("\n".join(map(json.dumps, records)))


@pytest.mark.parametrize(
    ("job", "feed", "tables"),
    [
        (claims.ingest_claims, "claims", ["bronze_claims", "unparsed_claims"]),
        (telematics.deduplicate_readings, "telematics", ["distinct_readings"]),
    ],
)
def test_restarted_stream_drops_erased_ids(stream_session, tmp_path, job, feed, tables):
    warehouse = Warehouse(stream_session, str(tmp_path / "warehouse"))
    context = StreamContext(str(tmp_path / "landing"), warehouse)
    write_landing_records(tmp_path / "landing" / feed, 0, ["kept"])
    run(job, context)

    erasure_log(warehouse).append(
        stream_session.sql("SELECT 'policy_id' AS id_name, 'erased' AS id"), 1
    )
    write_landing_records(tmp_path / "landing" / feed, 1, ["kept", "erased"])
    run(job, context)
    for table in tables:
        assert_same_rows(
            warehouse.read(table).select("policy_id"), [("kept",), ("kept",)]
        )
