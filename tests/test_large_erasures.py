"""Tests for erasures whose IDs exceed the broadcast threshold. All IDs are synthetic."""

from motorbook.session import materialize
from motorbook.sources.erased import erasure_log, drop_erased_records
from motorbook.sources.feeds import TELEMATICS
from motorbook.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    create_isolated_session,
    get_shuffled_columns,
)


def test_large_erasure_drops_readings_without_shuffling_payload(spark, tmp_path):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    )
    warehouse = Warehouse(session, str(tmp_path))
    erasure_log(warehouse).append(
        session.range(8000).selectExpr("'policy_id' AS id_name", "string(id) AS id"), 1
    )
    readings_df = materialize(
        session.range(60_000).selectExpr(
            "string(nullif(id % 20000, 0)) policy_id", "id speed"
        )
    )

    retained_df = drop_erased_records(readings_df, TELEMATICS, warehouse)
    assert "speed" not in get_shuffled_columns(retained_df)
    assert_same_rows(
        retained_df, readings_df.filter("policy_id IS NULL OR int(policy_id) >= 8000")
    )
