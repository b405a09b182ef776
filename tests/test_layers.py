"""Business rule tests for the twelve tables, with hand-computed results. All people and addresses are synthetic."""

from datetime import datetime

import pytest

from motorbook.layers import bronze, gold, silver
from motorbook.plans.book import Book
from motorbook.session import materialize
from motorbook.sources.feeds import (
    CLAIMS,
    CUSTOMERS,
    PAYOUTS,
    POLICIES,
    TELEMATICS,
    Feed,
)
from tests.support import assert_same_rows, make_raw_df


def records(spark, feed: Feed, *rows: tuple):
    """Build a raw DataFrame from tuples in the feed's field order. Trailing fields may be omitted."""
    return make_raw_df(spark, feed, [dict(zip(feed.fields, row)) for row in rows])


def test_only_blank_addresses_are_flagged_unless_strict(spark):
    addresses = {
        "null": None,
        "blank": " ",
        "cut": '{"street": "1 El',
        "good": '{"Street": "x", "zip": 7}',
    }
    raw_df = make_raw_df(
        spark,
        CUSTOMERS,
        [{"customer_id": key, "address": text} for key, text in addresses.items()],
    )
    assert_same_rows(
        bronze.bronze_customers(raw_df).select(
            "customer_id", "address_struct", "invalid_address_json"
        ),
        [
            ("null", None, False),
            ("blank", None, True),
            ("cut", (None, None, None, None), False),
            ("good", (None, None, None, "7"), False),
        ],
    )
    strict_df = bronze.bronze_customers(raw_df, strict_address=True)
    assert_same_rows(
        strict_df.filter("invalid_address_json").select("customer_id"),
        [("blank",), ("cut",)],
    )


def test_policy_flags_are_nullable_and_overlap_ignores_dates(spark):
    raw_df = records(
        spark,
        POLICIES,
        ("P1", "C1", "V1", "x", "2023-01-01", "2023-06-30", "0"),
        (None, "C1", "V1", "x", "2024-01-01", "2023-12-31", "-1"),
        (None, "C2", "V1", "x", None, None, "n/a"),
    )
    flag_columns = [
        "is_duplicate_policy",
        "invalid_premium_amount",
        "invalid_policy_dates",
        "has_overlapping_policies",
    ]
    expected = [
        (False, False, False, True),
        (True, True, True, True),
        (True, None, True, False),
    ]
    assert_same_rows(bronze.bronze_policies(raw_df).select(*flag_columns), expected)


def test_customer_history_tracks_only_name_or_birth_date_changes(spark):
    raw_df = records(
        spark,
        CUSTOMERS,
        ("C1", "Ana Vel", "1980-03-02", "2023-01-01"),
        ("C1", " ANA VEL", "02-03-1980", "2023-05-01"),
        ("C1", "Ana Ro", "1980-03-02", "2024-01-01"),
        ("C2", "ana ro", "1980-03-02", "2023-12-31"),
        ("C3", "Bo", "1975-12-13"),
        ("C4", "Kim"),
        ("C4", "Kim Lo"),
        ("C5", None, "1975-12-13", "2024-01-01"),
    )
    dimension_df = silver.dim_customers(bronze.bronze_customers(raw_df))
    assert_same_rows(
        dimension_df.select(
            "customer_id", "name", "valid_from", "valid_to", "is_current"
        ),
        [
            ("C1", " ANA VEL", datetime(2023, 5, 1), datetime(2024, 1, 1), False),
            ("C1", "Ana Ro", datetime(2024, 1, 1), None, True),
            ("C3", "Bo", datetime(1975, 12, 13), None, True),
            ("C4", "Kim", None, None, True),
            ("C4", "Kim Lo", None, None, True),
        ],
    )


@pytest.fixture(scope="module")
def book(spark) -> Book:
    rows_by_feed = {
        CUSTOMERS: [("C1", "Ana Vel", "1980-03-02")],
        POLICIES: [
            ("low", "C1", "V1", "car", "2024-01-10", None, "100"),
            ("medium", "C1", "V2", "Car", "2024-01-20", "2024-01-31", "0"),
            ("high", "C1", "V3", "CAR", "2024-01-31", None, "400"),
            ("stray", "C9", "V4", "car", "2024-02-01", None, "999"),
        ],
        TELEMATICS: [
            *[(policy, None, "80", "1000") for policy in ("low", "medium", "high")],
            *[("low", None, "81", "1100")] * 2,
            *[("medium", None, None, "1100", "yes")] * 5,
            *[("high", None, "81", "1100", "yes")] * 3,
        ],
        CLAIMS: [
            ("prompt", "low", "2024-01-10", "2024-01-11", "700", "closed"),
            ("slow", "medium", "2024-01-31", "2024-01-31", "50", "Closed"),
            ("new", "high", "2024-01-30", "2024-01-31", "100", None),
            ("denied", "low", "2024-01-12", "2024-01-12", "9000", "denied"),
            ("later", "low", "2024-03-01", "2024-03-01", "10", "open"),
            ("orphan", "stray", "2024-02-02", "2024-02-02", "10", "open"),
        ],
        PAYOUTS: [
            ("prompt", "2024-01-11", "700"),
            ("prompt", None, "-100"),
            ("slow", "2024-02-01", "50"),
        ],
    }
    book = Book(lambda feed: records(spark, feed, *rows_by_feed[feed]))
    book.policy_facts = materialize(book.policy_facts)
    book.claim_facts = materialize(book.claim_facts)
    return book


def test_risk_category_upper_bounds_are_inclusive(book):
    assert_same_rows(
        book.policy_facts.select(
            "policy_id", "premium_amount", "risk_score", "risk_category"
        ),
        [
            ("low", 100.0, 2.0, "LOW"),
            ("medium", None, 5.0, "MEDIUM"),
            ("high", 400.0, 6.0, "HIGH"),
        ],
    )


def test_claim_facts_derive_status_total_paid_and_coverage(book):
    assert_same_rows(
        book.claim_facts.select(
            "claim_id", "status", "total_amount_paid", "is_valid_claim"
        ),
        [
            ("prompt", "CLOSED", 600.0, True),
            ("slow", "REOPENED", 50.0, True),
            ("new", "OPEN", 0.0, False),
            ("denied", "DENIED", 0.0, True),
            ("later", "OPEN", 0.0, True),
        ],
    )


def test_gold_kpis_match_expected_values(book):
    facts = (book.policy_facts, book.claim_facts)
    january = datetime(2024, 1, 1)
    assert_same_rows(
        gold.kpi_loss_ratio(*facts), [(january, 500.0, 600.0, 150.0, 150.0, "NORMAL")]
    )
    assert_same_rows(
        gold.kpi_claim_processing_lag(book.claim_facts), [(january, 1, 0.0, 0, 1, 0)]
    )
    assert_same_rows(
        gold.kpi_frequency_severity(*facts),
        [(january, "CAR", 3, 3, 3250.0, 700.0, 1000.0)],
    )
    assert_same_rows(
        gold.kpi_premium_leakage_analysis(book.policy_facts, book.dimension),
        [
            (
                "high",
                "C1",
                6.0,
                "HIGH",
                400.0,
                750.0,
                1150,
                "Increase Premium on Renewal",
            )
        ],
    )
