"""Tests for the physical plan properties that let jobs scale to large, skewed inputs."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from motorbook.analytics import portfolio
from motorbook.analytics import queries as analytics
from motorbook.layers import bronze, gold, rollups, silver
from motorbook.operators.dedup import flag_duplicates
from motorbook.operators.joins import skew_join
from motorbook.operators.ordered import has_large_group
from motorbook.plans.book import YEAR_END, open_book
from motorbook.session import materialize
from motorbook.sources.feeds import PAYOUTS, POLICIES, TELEMATICS
from tests.support import assert_same_rows, get_final_plan, create_isolated_session


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that simulates large inputs by disabling broadcast joins and lowering AQE size thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    return create_isolated_session(spark, settings)


@pytest.fixture(scope="module")
def one_hot_key(large):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    return large.range(30_000, numPartitions=8).select(
        key, F.sha2(F.col("id").cast("string"), 256).alias("payload")
    )


def test_join_to_aggregate_splits_skewed_partition(one_hot_key):
    assert "skew=true" in get_final_plan(
        skew_join(one_hot_key, one_hot_key.groupBy("key").count(), ["key"])
    )


def test_flag_duplicates_splits_skewed_partition(one_hot_key):
    assert "skew=true" in get_final_plan(flag_duplicates(one_hot_key, ["key"], "again"))


def test_row_wise_bronze_tables_avoid_shuffle(spark, awkward_dir):
    for feed in (PAYOUTS, TELEMATICS):
        assert "Exchange" not in get_final_plan(
            open_book(spark, awkward_dir).flagged(feed)
        )


def test_policy_queries_avoid_windows_over_policy_id_or_type(large, awkward_dir):
    book = open_book(large, awkward_dir)
    for df in (
        book.flagged(POLICIES),
        book.latest_policies,
        gold.compute_premium_quartiles(book.policies),
    ):
        assert "Window" not in get_final_plan(df)


def test_claim_facts_avoid_forced_broadcasts_cross_joins_and_python_udfs(
    large, awkward_dir
):
    assert not re.search(
        "Broadcast|Cartesian|Python|Pandas",
        get_final_plan(open_book(large, awkward_dir).claim_facts),
    )


def test_risk_scores_prune_timestamps_and_aggregate_before_shuffle(spark, awkward_dir):
    plan = get_final_plan(
        rollups.compute_policy_risk(open_book(spark, awkward_dir).readings)
    )
    assert (
        "partial_min" in plan
        and "timestamp" not in plan
        and plan.count("Exchange") == 1
    )


def test_largest_claims_applies_group_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_final_plan(analytics.largest_claims(spark, awkward_dir)),
    )


def test_open_claims_aging_prunes_unused_address_parsing(spark, awkward_dir):
    plan = get_final_plan(analytics.open_claims_aging(spark, awkward_dir))
    assert "from_json" not in plan and "mileage" not in plan


def test_expensive_parsing_is_evaluated_once(spark, awkward_dir):
    book = open_book(spark, awkward_dir)
    assert (
        get_final_plan(silver.clean_customer_versions(book.customers)).count(
            "from_json"
        )
        == 1
    )
    assert (
        get_final_plan(bronze.filter_valid_readings(book.readings)).count(
            "dd-MM-yyyy HH:mm:ss"
        )
        == 1
    )


def test_histories_match_reference_sql_on_large_group_path(
    large, awkward_dir, awkward_sql, monkeypatch
):
    for module in (silver, portfolio):
        monkeypatch.setattr(
            module, "has_large_group", partial(has_large_group, limit=10)
        )
    book = open_book(large, awkward_dir)
    assert_same_rows(book.dimension, awkward_sql.result("dim_customers"))
    assert_same_rows(
        portfolio.detect_amendments(book.policies),
        awkward_sql.result("policy_amendments"),
    )


def test_premium_leakage_report_joins_customers_once(large, awkward_dir, monkeypatch):
    book, plans = open_book(large, awkward_dir), []
    monkeypatch.setattr(
        gold,
        "materialize",
        lambda df: plans.append(get_final_plan(df)) or materialize(df),
    )
    report_df = gold.kpi_premium_leakage_analysis(
        materialize(book.policy_facts), materialize(book.dimension), YEAR_END
    )
    assert (
        len(
            re.findall(
                r"Join\S* \[customer_id", get_final_plan(report_df) + "".join(plans)
            )
        )
        == 1
    )
