"""Boundary tests for the lending rules, using small inputs with hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from shelfload.lending import catalogue, circulation, loan_checks
from shelfload.lending.tables import LIBRARY, LOANS
from shelfload.operators.changes import build_scd2_history
from shelfload.operators.frames import create_local_df
from shelfload.operators.root_causes import blocking_keys
from tests.made_up_data import make_clean_library
from tests.support import assert_rows_equal, make_staged_tables, texts

UPDATES_SCHEMA = (
    "update_id bigint, exported_at timestamp_ntz, isbn string, rental_price string"
)


def _make_loan(
    issued_id: str, issued_date: str | None, isbn: str | None = None
) -> tuple:
    return issued_id, None, None, issued_date, isbn, None


@pytest.mark.parametrize(
    "n_loans, alert", [(0, "low"), (1, None), (6, None), (7, "high")]
)
def test_volume_alert_fires_only_below_one_third_or_above_twice_baseline(
    spark, n_loans, alert
):
    today = date(2024, 3, 1)
    baseline_rows = [
        (str(today - timedelta(days_ago)),) for days_ago in range(1, 29)
    ] * 3
    alerts_df = loan_checks.detect_volume_anomalies(
        texts(spark, "issued_date", *baseline_rows, *[("2024-3-1",)] * n_loans), today
    )
    assert_rows_equal(alerts_df, *([(today, n_loans, 84, alert)] if alert else []))


def test_loan_becomes_overdue_on_day_31(spark):
    older_loans = [
        _make_loan(issued_id, "2024-11-30") for issued_id in ("out", "back", "later")
    ]
    library = {
        "issued_status": [_make_loan("due", "2024-12-01"), *older_loans],
        "return_status": [
            ("R1", "back", None, "junk", None),
            ("R2", "later", None, "2025-01-01", None),
        ],
    }
    overdue_df = circulation.find_overdue_loans(
        make_staged_tables(spark, library), date(2024, 12, 31)
    )
    assert_rows_equal(
        overdue_df.select("issued_id", "days_overdue"), ("out", 1), ("later", 1)
    )


def test_prices_at_issue_uses_latest_update_as_of_midnight(spark):
    midnight = datetime(2024, 5, 2)
    after_midnight = midnight + timedelta(microseconds=1)
    updates = [
        (2, midnight, "I1", "3"),
        (1, midnight, "I1", "9"),
        (0, after_midnight, "I1", "?"),
    ]
    loans_df = texts(
        spark,
        LOANS.columns,
        *[_make_loan(f"L{day}", f"2024-05-0{day}", "I1") for day in (1, 2, 3)],
    )
    priced_df = circulation.prices_at_issue(
        loans_df, create_local_df(spark, updates, UPDATES_SCHEMA)
    ).drop("issued_date")
    assert_rows_equal(
        priced_df,
        ("L1", None, None),
        ("L2", midnight, Decimal(3)),
        ("L3", after_midnight, None),
    )


def test_scd2_versions_span_hours_and_use_null_safe_equality(spark):
    times = [datetime(2024, 5, 2) + timedelta(minutes=25 * i) for i in range(8)]
    prices = [None, None, None, None, "3", "3", "4", "3"]
    updates_df = create_local_df(
        spark,
        [(0, time, "I1", price) for time, price in zip(times, prices)],
        UPDATES_SCHEMA,
    )
    assert_rows_equal(
        build_scd2_history(
            updates_df, "isbn", "rental_price", "exported_at", "update_id"
        ).drop("isbn"),
        (1, None, times[0], times[4]),
        (2, "3", times[4], times[6]),
        (3, "4", times[6], times[7]),
        (4, "3", times[7], None),
    )


def test_loan_number_gaps_exclude_out_of_range_returns(spark):
    def make_ids_df(*numbers: int):
        return texts(
            spark,
            "issued_id",
            ("l000000007",),
            *[(f"L{number:09}",) for number in numbers],
        )

    gaps_df = loan_checks.find_loan_number_gaps(
        make_ids_df(5, 6, 6, 8, 100_000), make_ids_df(1, 8, 9, 9, 99_999, 100_001)
    )
    assert_rows_equal(gaps_df, (7, 7, 1, 0), (9, 99_999, 99_991, 3))


def test_isbn_correction_requires_unique_candidate(spark):
    books_df = texts(
        spark, "isbn", ("979-0000000011",), ("979-0000000011",), ("979-0000000012",)
    )
    loan_isbns = [
        "979-0000000011",
        "9790000000011",
        "9790000000013",
        "8790000000012",
        "8790000000099",
        "979",
    ]
    assert_rows_equal(
        catalogue.suggest_isbn_corrections(
            texts(spark, "issued_book_isbn", *zip(loan_isbns)), books_df
        ).drop("n_loans"),
        ("9790000000011", "same_digits", 1, "979-0000000011"),
        ("9790000000013", "one_digit", 2, None),
        ("8790000000012", "one_digit", 1, "979-0000000012"),
        ("8790000000099", "none", 0, None),
        ("979", "none", 0, None),
    )


def test_blocked_rows_are_attributed_to_root_cause(spark):
    library = make_clean_library()
    library["branch"].append(("B1", None, "Elsewhere", None))
    assert_rows_equal(
        blocking_keys(make_staged_tables(spark, library), LIBRARY),
        ("branch", "B1", "key_conflict", "employees", 1),
        ("branch", "B1", "key_conflict", "issued_status", 1),
        ("branch", "B1", "key_conflict", "return_status", 2),
        ("issued_status", "L77", "missing", "return_status", 1),
        ("issued_status", None, "missing", "return_status", 1),
    )
