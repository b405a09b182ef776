"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from motorbook.analytics import queries as analytics
from motorbook.models import anomalies
from motorbook.plans.book import open_book
from motorbook.quality import queries as quality
from motorbook.sources.feeds import FEEDS
from tests.support import assert_same_rows, utc, write_archive


@pytest.fixture
def report(spark, tmp_path_factory):
    """Return a function that runs a report on input records keyed by feed name."""

    def run_report(job, **kwargs):
        tables = {
            FEEDS[name].archive_table: kwargs.pop(name)
            for name in FEEDS.keys() & kwargs.keys()
        }
        return job(
            spark, write_archive(tmp_path_factory.mktemp("case"), tables), **kwargs
        )

    return run_report


def make_trip_readings(policy_id: str, day: str, start_mileage: int) -> list[dict]:
    """Build readings for a 50-mile trip at one mile per minute, with hard braking every tenth mile."""
    start = datetime.fromisoformat(f"{day} 11:30")
    return [
        {
            "policy_id": policy_id,
            "timestamp": str(start + timedelta(minutes=step)),
            "mileage": str(start_mileage + step),
            "hard_braking_event": str(step > 0 and step % 10 == 0),
        }
        for step in range(51)
    ]


def test_credible_score_ignores_bad_mileage_bad_timestamps_and_duplicates(report):
    faults = {
        "clean": [],
        "lost point": [{"timestamp": "2024-03-20 11:29:00", "mileage": "10500"}],
        "old clock": [{"timestamp": "1970-01-01 00:00:00", "mileage": "0"}],
        "resent": make_trip_readings("resent", "2024-03-01", 1000),
    }
    readings = [
        row
        for policy_id in faults
        for row in make_trip_readings(policy_id, "2024-03-01", 1000)
        + make_trip_readings(policy_id, "2024-03-20", 1050)
    ]
    readings += [
        row | {"policy_id": policy_id}
        for policy_id, rows in faults.items()
        for row in rows
    ]
    scores_df = report(analytics.credible_risk_scores, telematics=readings)
    credible_scores_df = scores_df.drop("risk_score", "risk_category")
    assert_same_rows(
        credible_scores_df,
        [(policy_id, 10, 100.0, 0.5, 10.0, "HIGH") for policy_id in faults],
    )
    assert_same_rows(
        scores_df.filter("risk_category = 'LOW'").select("policy_id"),
        [("lost point",), ("old clock",)],
    )


@pytest.mark.parametrize("stray_days", [[], ["1970-01-01"]])
def test_claim_surge_days_flags_only_the_spike_in_a_flat_series(report, stray_days):
    incident_dates = (
        [str(date(2024, 1, 1) + timedelta(offset)) for offset in range(45)] * 99
        + ["2024-02-10"] * 60
        + stray_days
    )
    claims = [
        {"claim_id": str(index), "incident_date": day, "claim_type": "hail"}
        for index, day in enumerate(incident_dates)
    ]
    surges_df = report(analytics.claim_surge_days, claims=claims)
    assert_same_rows(surges_df, [("HAIL", date(2024, 2, 10), 159, 0.0, 99.0, 6.0)])


def test_cape_cod_reserves_include_quarter_with_premium_and_no_payments(report):
    """Cumulative payments double in their second quarter, so 138 of the 184 earned premium is developed, against 69 paid."""
    payment_dates = ("2025-08-02", "2025-11-01")
    reserves_df = report(
        analytics.cape_cod_reserves,
        policies=[
            {
                "policy_id": "P1",
                "start_date": "2025-07-01",
                "end_date": "2025-12-31",
                "premium_amount": "184",
            }
        ],
        claims=[{"claim_id": "L1", "incident_date": "2025-08-01"}],
        payouts=[
            {"claim_id": "L1", "payment_date": day, "amount_paid": "34.5"}
            for day in payment_dates
        ],
    )
    expected_q3 = (date(2025, 7, 1), 92.0, 69.0, 1.0)
    expected_q4 = (date(2025, 10, 1), 92.0, 0.0, 0.5)
    assert_same_rows(
        reserves_df, [(*expected_q3, 0.0, 0.5, 0.0), (*expected_q4, 0.0, 0.5, 23.0)]
    )


def test_silent_devices_excludes_devices_sending_invalid_timestamps(report):
    timestamp_by_policy = {
        "quiet": None,
        "past": "1970-01-01",
        "future": "2036-01-01",
        "unreadable": "1700000000",
    }
    readings = [
        {
            "policy_id": policy_id,
            "timestamp": "2025-10-01",
            "landed_at": utc("2025-10-01"),
        }
        for policy_id in timestamp_by_policy
    ]
    readings += [
        {
            "policy_id": policy_id,
            "timestamp": timestamp,
            "landed_at": utc("2025-10-02" if timestamp else "2025-09-01"),
        }
        for policy_id, timestamp in timestamp_by_policy.items()
    ]
    policies = [
        {"policy_id": policy_id, "start_date": "2025-01-01"}
        for policy_id in timestamp_by_policy
    ]
    inactive_devices_df = report(
        quality.silent_devices, policies=policies, telematics=readings
    )
    assert_same_rows(
        inactive_devices_df, [("quiet", None, None, 2, 1, datetime(2025, 10, 1), 91)]
    )


@pytest.mark.parametrize("end_date", ["2026-10-31", "9999-12-31", None])
def test_open_ended_policy_earns_premium_over_one_year(report, end_date):
    policies = [
        {
            "policy_id": "P1",
            "start_date": "2025-11-01",
            "end_date": end_date,
            "premium_amount": "365",
        }
    ]
    assert_same_rows(
        report(analytics.unearned_premium_reserve, policies=policies),
        [
            (date(2025, 11, 1), None, 365.0, 30.0, 335.0),
            (date(2025, 12, 1), None, 0.0, 31.0, 304.0),
        ],
    )


def test_reserve_rollforward_uses_point_in_time_values(report):
    def make_claim(claim_id: str, month: int, status: str | None, amount: str) -> dict:
        fields = {"status": status, "claim_amount": amount, "filed_date": "2025-08-01"}
        return {"claim_id": claim_id, "landed_at": utc(f"2025-{month:02}-01"), **fields}

    def make_payout(claim_id: str, day: str, amount: str) -> dict:
        return {
            "claim_id": claim_id,
            "payment_date": day,
            "amount_paid": amount,
            "landed_at": utc(day),
        }

    claims = [
        make_claim("A", 8, None, "100.005"),
        make_claim("A", 10, "open", "150"),
        make_claim("B", 8, "closed", "50"),
    ]
    payouts = [
        make_payout("A", "2025-07-01", "10"),
        make_payout("A", "2025-11-01", "200"),
        make_payout("B", "2025-11-01", "20"),
    ]
    payouts += [
        make_payout("B", "2025-12-01", "NaN"),
        make_payout("B", "2026-01-01", "30"),
    ]
    assert_same_rows(
        report(analytics.claim_reserve_rollforward, claims=claims, payouts=payouts),
        [
            (date(2025, 8, 1), 0.0, 90.01, 0.0, 0.0, 90.01),
            (date(2025, 9, 1), 90.01, 0.0, 0.0, 0.0, 90.01),
            (date(2025, 10, 1), 90.01, 0.0, 49.99, 0.0, 140.0),
            (date(2025, 11, 1), 140.0, 0.0, 30.0, 140.0, 30.0),
            (date(2025, 12, 1), 30.0, 0.0, 0.0, 0.0, 30.0),
        ],
    )


def test_builds_claim_anomaly_indicators(report):
    def build_indicators(spark, archive_dir):
        book = open_book(spark, archive_dir)
        return anomalies.build_anomaly_indicators(
            book.latest_claims, book.latest_policies, book.payouts, book.readings
        )

    dates = {"incident_date": "2024-03-07", "filed_date": "2024-03-17"}
    indicators_df = report(
        build_indicators,
        policies=[{"policy_id": "P1", "start_date": "2024-03-10"}],
        claims=[{"claim_id": "L1", "policy_id": "P1", "claim_amount": "200", **dates}],
        payouts=[{"claim_id": "L1", "payment_date": "2024-03-15", "amount_paid": "150"}]
        * 2,
        telematics=make_trip_readings("P1", "2024-03-01", 0),
    )
    assert_same_rows(
        indicators_df,
        [("L1", "P1", None, 200.0, 200.0, 10.0, -3.0, 3.0, 50.0, 2.0, 2.0, 500 / 71)],
    )
