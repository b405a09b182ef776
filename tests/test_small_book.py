"""Compare the reports with hand-calculated results for a small, synthetic book of business."""

from datetime import date, datetime
from functools import partial

import pytest

from motorbook.analytics import queries as analytics
from motorbook.quality import queries as quality
from motorbook.session import parallel_map
from motorbook.sources.feeds import CLAIMS, CUSTOMERS, PAYOUTS, POLICIES, TELEMATICS
from tests.support import assert_same_rows, utc, write_archive

day = partial(date, 2025)
time = partial(datetime, 2025)
BORN, LANDED = date(1980, 1, 2), time(10, 1)

# C2 is an older duplicate of C1, and C3 shares C1's address. P2 renews P1, and customer deduplication orphans P4.
RECORDS = {
    CUSTOMERS: [
        (
            "C1",
            "Ana",
            "1980-01-02",
            "2025-01-01 00:00:00",
            "700",
            "nurse",
            '{"street":"Elm","state":"QA","zip":"7"}',
        ),
        ("C2", "ana ", "02-01-1980", "2024", "n/a"),
        ("C3", "Anna", "01/02/1980", None, None, None, '{"street": "ELM", "zip": 7}'),
    ],
    POLICIES: [
        ("P1", "C1", "V1", "car", "2025-09-01", "2025-09-30", "300", "100"),
        ("P2", "C1", "V1", "car", "2025-09-30", "2025-10-29", "600"),
        ("P3", "C3", "V2", "car", "2025-12-30", None, "365"),
        ("P4", "C2", "V3", "car", None, None, "1,2"),
    ],
    CLAIMS: [
        ("L1", "P1", "2025-09-10", "2025-09-11", "150", "closed", "glass"),
        ("L2", "P2", "2025-10-05", "2025-10-06", "40", "closed", "glass"),
        ("L3", "p1 ", "02-15-2025", None, "5", None, "glass"),
    ],
    PAYOUTS: [
        ("L1", "2025-09-29", "60"),
        ("L1", "2025-10-01", "60"),
        ("L2", "2025-10-06", "30"),
    ],
    TELEMATICS: [
        ("P1", "2025-09-05 10:00:00", "50", "0", "n"),
        ("P1", "2025-09-05 10:30:00", "90", "40", "y"),
        ("P1", "2025-10-02 10:00:00", "20", "10", "n"),
    ],
}

EXPECTED_ROWS = {
    analytics.telematics_rollup: [
        ("P1", 3, 40.0, 1, 1, time(9, 5, 10), time(10, 2, 10))
    ],
    analytics.payout_rollup: [
        ("L1", 2, 120.0, day(9, 29), day(10, 1)),
        ("L2", 1, 30.0, day(10, 6), day(10, 6)),
    ],
    analytics.active_policy_premium_quartile: [
        ("P3", "CAR", "LOW", 365.0, 365.0, True),
        ("P3", "CAR", "LOW", 730.0, 365.0, False),
    ],
    analytics.monthly_ledger: [
        (time(9, 1), 900.0, 0.0, 150.0, 900.0, 150.0, 150 / 9),
        (time(10, 1), 0.0, 30.0, 0.0, 900.0, 180.0, 20.0),
        (time(11, 1), 0.0, 0.0, 0.0, 900.0, 180.0, 20.0),
        (time(12, 1), 1095.0, 0.0, 0.0, 1995.0, 180.0, 180 / 19.95),
    ],
    analytics.claim_settlement_lag: [
        (time(9, 1), 1, 20.0, 20, 20, 1, 0),
        (time(10, 1), 1, 0.0, 0, 0, 1, 0),
    ],
    analytics.claims_customer_asof: [
        ("L1", "P1", "C1", day(9, 10), time(1, 1), "QA", 700, "Nurse", True),
        ("L2", "P2", "C1", day(10, 5), time(1, 1), "QA", 700, "Nurse", True),
    ],
    analytics.paid_development_triangle: [
        (day(7, 1), 0, 1, 60.0, 60.0),
        (day(7, 1), 1, 1, 60.0, 120.0),
        (day(10, 1), 0, 1, 30.0, 30.0),
    ],
    analytics.chain_ladder_reserves: [
        (day(7, 1), 1, 120.0, 1.0, 120.0, 0.0),
        (day(10, 1), 0, 30.0, 2.0, 60.0, 30.0),
    ],
    analytics.open_claims_aging: [("GLASS", "REOPENED", "61-365", 1, 111, 120.0, 30.0)],
    analytics.coverage_limit_breaches: [("L1", "P1", 100.0, day(10, 1), 120.0, 120.0)],
    analytics.largest_claims: [
        (day(9, 1), "CAR", 1, "L1", "P1", 150.0, 1.0),
        (day(10, 1), "CAR", 1, "L2", "P2", 40.0, 1.0),
    ],
    analytics.earned_loss_ratio: [
        (day(9, 1), "CAR", 31, 320.0, 150.0, 150 / 3.2),
        (day(10, 1), "CAR", 29, 580.0, 40.0, 40 / 5.8),
        (day(12, 1), "CAR", 2, 4.0, 0.0, 0.0),
    ],
    analytics.loss_ratio_segment_cube: [
        (3, "QA", None, None, 2, 900.0, 30.0, 150.0, 20.0, "NORMAL"),
        (3, "UNKNOWN", None, None, 1, 1095.0, 0.0, 0.0, 0.0, "NORMAL"),
        (7, None, None, None, 3, 1995.0, 30.0, 150.0, 180 / 19.95, "NORMAL"),
    ],
    analytics.customer_summary: [
        ("C1", 2, 1, day(9, 1), 900.0, 2, 150.0, 5.0),
        ("C3", 1, 1, day(12, 30), 730.0, 0, 0.0, 0.0),
    ],
    analytics.policies_in_force_daily: [
        ("CAR", day(9, 1), 1, 1, 0),
        ("CAR", day(9, 30), 2, 1, 1),
        ("CAR", day(10, 29), 1, 0, 1),
        ("CAR", day(12, 30), 1, 1, 0),
    ],
    analytics.coverage_spells: [
        ("C1", "V1", day(9, 1), day(10, 29), 2, None),
        ("C3", "V2", day(12, 30), None, 1, None),
    ],
    analytics.renewal_retention: [
        (day(9, 1), "CAR", 1, 1, 1.0, 2.0),
        (day(10, 1), "CAR", 1, 0, 0.0, None),
    ],
    analytics.policy_amendments: [
        ("P3", time(12, 1), "premium_amount", 365.0, 730.0, None, None)
    ],
    analytics.risk_score_lift: [(1, 1, 5.0, 5.0, 1, 1000.0, 1.0)],
    analytics.telematics_trips: [
        ("P1", time(9, 5, 10), time(9, 5, 10, 30), 2, 40.0, 90.0, 1, 1),
        ("P1", time(10, 2, 10), time(10, 2, 10), 1, 0.0, 20.0, 0, 0),
    ],
    analytics.monthly_risk_migration: [
        (day(9, 1), "NONE", "MEDIUM", 1),
        (day(10, 1), "MEDIUM", "LOW", 1),
    ],
    analytics.pre_incident_driving: [
        ("L1", "P1", day(9, 10), 2, 1, 1, 1, 90.0),
        ("L2", "P2", day(10, 5), 0, 0, 0, 0, None),
    ],
    analytics.uncovered_driving: [("P1", 3, 0, 1, 1, time(10, 2, 10))],
    analytics.customer_identity_clusters: [
        ("C1", "C1", 2),
        ("C2", "C1", 2),
        ("C3", "C3", 1),
    ],
    analytics.linked_customer_groups: [("C1", 2, 3, 2, 190.0)],
    analytics.heavy_telematics_keys: [(day(10, 1), "P1", 3, 3)],
    analytics.claim_audit_sample: [("L3", "GLASS", None, 5.0, 1, 1.0)],
    analytics.approx_speed_quantiles: [
        (day(9, 1), "CAR", 2, 50.0, 90.0, 90.0),
        (day(10, 1), "CAR", 1, 20.0, 20.0, 20.0),
    ],
    analytics.approx_reporting_policies: [(day(9, 5), 2, 1, 1), (day(10, 2), 1, 1, 1)],
    quality.date_format_profile: [
        ("dob", "yyyy-MM-dd", 1, 0, BORN, BORN),
        ("dob", "dd-MM-yyyy", 1, 0, BORN, BORN),
        ("dob", "MM/dd/yyyy", 1, 1, BORN, BORN),
    ],
    quality.timestamp_format_profile: [
        ("updated_at", "yyyy-MM-dd HH:mm:ss", 1, 0, time(1, 1), time(1, 1)),
        ("updated_at", "lenient", 1, 0, datetime(2024, 1, 1), datetime(2024, 1, 1)),
        ("updated_at", "missing", 1, 0, None, None),
        ("timestamp", "yyyy-MM-dd HH:mm:ss", 3, 1, time(9, 5, 10), time(10, 2, 10)),
    ],
    quality.value_cast_audit: [
        ("credit_score", 1, 1, 1, "n/a", 1),
        ("premium_amount", 0, 1, 4, "1,2", 1),
    ],
    quality.address_strict_validation: [
        ("C1", LANDED, "Elm", None, "QA", "7", "incomplete"),
        ("C2", LANDED, None, None, None, None, "missing"),
        ("C3", LANDED, "ELM", None, None, "7", "incomplete"),
    ],
    quality.incident_date_repair: [("L3", "p1 ", "02-15-2025", None, day(2, 15))],
    quality.customer_dedup_audit: [("C2", "C1", 1, False, 1)],
    quality.dq_flag_summary: [
        ("bronze_policies", "is_duplicate_policy", day(10, 1), 1, 3, 0, 0.25),
        ("bronze_policies", "is_duplicate_policy", day(12, 1), 1, 0, 0, 1.0),
        ("bronze_policies", "has_overlapping_policies", day(10, 1), 3, 1, 0, 0.75),
        ("bronze_policies", "has_overlapping_policies", day(12, 1), 1, 0, 0, 1.0),
        ("bronze_policies", "invalid_policy_dates", day(10, 1), 1, 3, 0, 0.25),
    ],
    quality.dq_enforced_split: [
        ("bronze_policies", "", "clean", 4),
        ("bronze_policies", "invalid_policy_dates", "quarantine", 1),
        *[
            (f"bronze_{feed}", "", "clean", 3)
            for feed in ("customers", "claims", "payouts", "iot_telematics")
        ],
    ],
    quality.orphan_references: [("raw_claims", "p1 ", 1, LANDED, "P1")],
    quality.duplicate_key_conflicts: [
        ("bronze_policies", "P3", 2, 2, "premium_amount")
    ],
    quality.layer_reconciliation: [
        ("policies", 5, 1, 0, 4, 1995.0, 0.0, 0.0, 1995.0),
        ("claims", 3, 1, 0, 2, 195.0, 5.0, 0.0, 190.0),
    ],
    quality.policy_true_overlaps: [("P1", "P2", "C1", "V1", day(9, 30), day(9, 30), 1)],
    quality.duplicate_payment_suspects: [("L1", 60.0, day(10, 1), day(9, 29), 2)],
    quality.odometer_anomalies: [("P1", 2, 1, 0, 40.0, 40.0)],
    quality.customer_fuzzy_matches: [(BORN, "ana", "anna", 1, "C1", "C3")],
    quality.feed_landing_delay: [("payouts", day(10, 1), 3, 0, 1, 0, 0, 2)],
}

# Restrict the longer reports to the rows that have hand-calculated expected values.
RESULT_FILTERS = {
    analytics.loss_ratio_segment_cube: "grouping_level IN (3, 7)",
    analytics.policies_in_force_daily: "started + ended > 0",
    analytics.claim_audit_sample: "status IS NULL",
    quality.date_format_profile: "column_name = 'dob'",
    quality.value_cast_audit: "unreadable_count > 0",
    quality.dq_flag_summary: "true_count > 0",
    quality.feed_landing_delay: "feed = 'payouts'",
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    tables = {
        feed.archive_table: [
            dict(zip(feed.fields, row), landed_at=utc("2025-10-01")) for row in rows
        ]
        for feed, rows in RECORDS.items()
    }
    tables["raw_policies"].append(
        tables["raw_policies"][2]
        | {"premium_amount": "730", "landed_at": utc("2025-12-01")}
    )
    archive_dir = write_archive(tmp_path_factory.mktemp("book"), tables)
    outputs = parallel_map(
        spark,
        lambda job: job(spark, archive_dir)
        .filter(RESULT_FILTERS.get(job, "true"))
        .toArrow(),
        EXPECTED_ROWS,
    )
    return dict(zip(EXPECTED_ROWS, outputs))


@pytest.mark.parametrize("report", EXPECTED_ROWS)
def test_report_returns_expected_rows(results, report):
    assert_same_rows(results[report], EXPECTED_ROWS[report])
