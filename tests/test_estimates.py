"""Tests comparing approximate aggregates and samples with exact results."""

import math
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from motorbook.analytics import claims, queries
from tests.support import DuckDbReference, assert_same_rows, data_dir, to_sorted_rows


def archives(edge_case_dir: str):
    return [
        (archive_dir, DuckDbReference(archive_dir))
        for archive_dir in (edge_case_dir, data_dir("sf0.01"))
    ]


def test_approx_speed_quantiles_are_within_rank_tolerance(spark, awkward_dir):
    for archive_dir, reference in archives(awkward_dir):
        groups = reference.query(
            """SELECT date_trunc('month', "timestamp")::DATE, policy_type, list(speed ORDER BY speed)
               FROM timed_readings JOIN latest_policies USING (policy_id)
               WHERE isfinite(speed) AND speed >= 0 GROUP BY 1, 2"""
        )
        exact = {
            (month, policy_type): speeds
            for month, policy_type, speeds in to_sorted_rows(groups)
        }
        actual = to_sorted_rows(queries.approx_speed_quantiles(spark, archive_dir))
        assert [row[:3] for row in actual] == to_sorted_rows(
            [(*key, len(speeds)) for key, speeds in exact.items()]
        )
        for month, policy_type, count, *percentiles in actual:
            for quantile, speed in zip((0.5, 0.9, 0.99), percentiles, strict=True):
                min_rank = bisect_left(exact[month, policy_type], speed) + 1
                max_rank = bisect_right(exact[month, policy_type], speed)
                tolerance = count / 1000 + 1
                assert (
                    min_rank <= max_rank
                    and min_rank - tolerance <= quantile * count <= max_rank + tolerance
                )


def test_approx_reporting_policy_counts_are_within_five_percent(spark, awkward_dir):
    for archive_dir, reference in archives(awkward_dir):
        daily_groups = reference.query(
            'SELECT "timestamp"::DATE, list(policy_id) FROM timed_readings GROUP BY 1'
        )
        ids_by_day = dict(to_sorted_rows(daily_groups))
        actual = to_sorted_rows(queries.approx_reporting_policies(spark, archive_dir))
        assert {day: count for day, count, _, _ in actual} == {
            day: len(ids) for day, ids in ids_by_day.items()
        }
        for day, _, daily_count, trailing_count in actual:
            window_ids = set().union(
                *[
                    ids
                    for other_day, ids in ids_by_day.items()
                    if 0 <= (day - other_day).days < 30
                ]
            )
            assert math.isclose(
                daily_count, len(set(ids_by_day[day])), rel_tol=0.05, abs_tol=2
            )
            assert math.isclose(
                trailing_count, len(window_ids), rel_tol=0.05, abs_tol=2
            )


def test_audit_sample_is_proportionally_stratified(spark, awkward_dir, awkward_sql):
    sample_df = queries.claim_audit_sample(spark, awkward_dir)
    strata_df = sample_df.groupBy("claim_type", "status", "stratum_size").agg(
        F.count_distinct("claim_id"), F.sum("weight")
    )
    expected_sql = """SELECT claim_type, status, count(*), (count(*) + 19) // 20, count(*)::DOUBLE
                  FROM latest_claims GROUP BY 1, 2"""
    assert_same_rows(strata_df, to_sorted_rows(awkward_sql.query(expected_sql)))
    population = awkward_sql.query(
        "SELECT claim_id, claim_type, status, claim_amount FROM latest_claims"
    )
    assert {row[:4] for row in to_sorted_rows(sample_df)} <= set(
        to_sorted_rows(population)
    )


def test_audit_sample_is_uniform_and_deterministic(spark):
    claims_df = spark.range(20_000).selectExpr(
        "string(id) AS claim_id",
        "'GLASS' AS claim_type",
        "string(null) AS status",
        "id AS claim_amount",
    )
    sampled = to_sorted_rows(
        claims.sample_claims_for_audit(claims_df).select("claim_amount")
    )
    assert (
        len(sampled) == 1000
        and 450 < sum(amount < 10_000 for (amount,) in sampled) < 550
    )
    assert (
        to_sorted_rows(
            claims.sample_claims_for_audit(claims_df.repartition(5)).select(
                "claim_amount"
            )
        )
        == sampled
    )
    assert (
        to_sorted_rows(
            claims.sample_claims_for_audit(claims_df, seed=1).select("claim_amount")
        )
        != sampled
    )
