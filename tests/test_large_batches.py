"""Tests that merges stay exact and avoid shuffling full stored rows when keys exceed the broadcast threshold."""

import pytest
from pyspark.sql import functions as F

from motorbook.operators import key_filter
from motorbook.operators.dedup import flag_duplicates
from motorbook.operators.joins import semi_join, anti_join
from motorbook.session import materialize
from motorbook.sources.warehouse import REMOVED_COLUMN, Warehouse
from tests.support import (
    assert_same_rows,
    to_sorted_rows,
    create_isolated_session,
    get_shuffled_columns,
    stopped_before_commit,
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return 20,000 rows in a session with an 8 KB broadcast threshold. A third of the keys repeat and one is null."""
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    )
    return materialize(
        session.range(20_000).selectExpr(
            "string(nullif(id % 15000, 0)) AS key", "id AS payload"
        )
    )


def test_large_semi_and_anti_joins_do_not_shuffle_payload(rows):
    keys_df = rows.filter("payload % 2 = 0").select("key")
    for result_df, remainder in (
        (semi_join(rows, keys_df), 0),
        (anti_join(rows, keys_df), 1),
    ):
        assert "payload" not in get_shuffled_columns(result_df)
        assert_same_rows(result_df, rows.filter(f"payload % 2 = {remainder}"))
    assert "payload" in get_shuffled_columns(rows.join(keys_df, "key", "left_semi"))


def test_semi_join_is_exact_with_saturated_key_filter(rows, monkeypatch):
    monkeypatch.setattr(key_filter, "MAX_WORDS", 1)
    odd_df = rows.filter("payload % 2 = 1")
    assert_same_rows(semi_join(rows, odd_df.select("key")), odd_df)


def test_prefilter_keeps_all_matches_with_few_false_positives(rows):
    matching_df = rows.filter("payload % 10 = 0")
    candidates = set(
        to_sorted_rows(key_filter.prefilter_by_keys(rows, matching_df.select("key")))
    )
    assert candidates >= set(to_sorted_rows(matching_df)) and len(candidates) < 2500
    assert key_filter.prefilter_by_keys(rows, rows.limit(0).select("key")).isEmpty()


def test_flag_duplicates_does_not_shuffle_payload(rows):
    flagged_df = flag_duplicates(rows, ["key"], "again")
    assert "payload" not in get_shuffled_columns(flagged_df)
    assert_same_rows(
        flagged_df, rows.withColumn("again", F.expr("payload % 15000 < 5000"))
    )


def test_large_patch_is_merged_on_write_not_on_read(rows, tmp_path):
    warehouse = Warehouse(rows.sparkSession, str(tmp_path), database="large_patches")
    warehouse.table("numbers").replace(expected_df := rows)
    for batch_id, condition in enumerate(
        ["payload % 2 = 0", "payload % 5 < 3", "key <=> '10' OR key IS NULL"]
    ):

        def apply_patch() -> None:
            old_df = warehouse.read("numbers").filter(condition)
            warehouse.table("numbers").amend(
                "key",
                old_df,
                old_df.withColumn("payload", F.col("payload") + 10),
                batch_id,
            )

        with stopped_before_commit("numbers"):
            apply_patch()
        apply_patch()
        removed_df = (
            warehouse.table("numbers")
            .changes(batch_id)
            .filter(REMOVED_COLUMN)
            .drop(REMOVED_COLUMN)
        )
        assert_same_rows(removed_df, expected_df.filter(condition))
        expected_df = expected_df.withColumn(
            "payload", F.expr(f"payload + if({condition}, 10, 0)")
        )
        assert "payload" not in get_shuffled_columns(warehouse.read("numbers"))
        assert_same_rows(warehouse.read("numbers"), expected_df)
        assert_same_rows(rows.sparkSession.table("large_patches.numbers"), expected_df)
