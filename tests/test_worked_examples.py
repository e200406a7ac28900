"""Tests for the built-in jobs on small synthetic datasets with hand-computed expected results."""

from __future__ import annotations

from decimal import Decimal

from shelfload.queries import keys, loads, maintenance, profiles, quality, reports
from tests.made_up_data import write_data_folder
from tests.support import assert_rows_equal


def _make_loan(
    issued_id: str | None,
    member_id: str | None = None,
    issued_date: str | None = None,
    isbn=None,
    clerk=None,
) -> tuple:
    return issued_id, member_id, None, issued_date, isbn, clerk


def _make_book(isbn: str, price: str | None, category: str | None = None) -> tuple:
    return isbn, None, category, price, None, None, None


def test_dedupe_loans_keeps_most_complete_record(spark, tmp_path):
    duplicates = [
        _make_loan("L1"),
        _make_loan("L1"),
        _make_loan("L1", "", " "),
        _make_loan("L1", "M1"),
    ]
    tied_duplicates = [
        _make_loan("L2", None, "a"),
        _make_loan("L2", "b"),
        _make_loan("L2", "B"),
    ]
    folder = write_data_folder(
        tmp_path,
        {
            "issued_status": [
                *duplicates,
                *tied_duplicates,
                _make_loan("l2"),
                _make_loan(None, "M1"),
            ]
        },
    )
    expected = [
        (*_make_loan("L1", "", " "), 4, 3),
        (*_make_loan("L2", "B"), 3, 3),
        (*_make_loan("l2"), 1, 1),
    ]
    assert_rows_equal(keys.dedupe_loans(spark, folder), *expected)


def test_snapshot_diff_ignores_date_formatting_but_detects_text_padding(
    spark, tmp_path
):
    old = [
        ("same", "A", None, "2020-1-5"),
        ("moved", "A", "x", "junk"),
        ("gone", *[None] * 3),
        (None, "A", None, None),
    ]
    new = [
        *[("same", "A", None, " 2020-01-05")] * 2,
        ("moved", "A", "x ", "2020-1-5"),
        ("new", *[None] * 3),
    ]
    conflicts = [("twins", "A", None, None), ("twins", "B", None, None)]
    folder = write_data_folder(
        tmp_path, {"members": old, "members_next": new + conflicts}
    )
    assert_rows_equal(
        maintenance.members_snapshot_diff(spark, folder),
        ("moved", "changed", "member_address,reg_date"),
        ("gone", "removed", None),
        ("new", "added", None),
        ("twins", "conflict", None),
    )


def test_drift_compares_value_pattern_distributions(spark, tmp_path):
    old = [
        ("M1", "Åse", None, reg_date)
        for reg_date in ("2020-1-5", "2021-12-31", "2021-12-31", None)
    ]
    new = [("M22", "42", None, reg_date) for reg_date in ("2020-1-5", "1/5/2020")]
    assert_rows_equal(
        maintenance.export_drift(
            spark, write_data_folder(tmp_path, {"members": old, "members_next": new})
        ),
        ("member_id", 0, 0, 1, 1, 0),
        ("member_name", 0, 0, 1, 1, 1),
        ("member_address", 1, 1, 0, 0, 0),
        ("reg_date", 0.25, 0, 2, 2, 0.5),
    )


def test_price_outliers_are_more_than_three_iqrs_outside_quartiles(spark, tmp_path):
    # Of the nine valid prices, Q1 (third) is 10 and Q3 (seventh) is 12, so the inclusive bounds are 4 and 18.
    prices = ["3.99", "4", "10", "11", "11", "11", "12", "18", "18.01", "free"]
    books = [
        *[_make_book(f"I{i}", price) for i, price in enumerate(prices)],
        _make_book("alone", "900", "Atlas"),
    ]
    outliers_df = quality.price_outliers(
        spark, write_data_folder(tmp_path, {"books": books})
    )
    assert_rows_equal(
        outliers_df,
        ("I0", None, Decimal("3.99"), 10, 12),
        ("I8", None, Decimal("18.01"), 10, 12),
    )


def test_revenue_counts_distinct_borrowers_at_each_grain(spark, tmp_path):
    january_loans = [_make_loan("L1", "M1", "2024-1-5", "I1", "S1")] * 2 + [
        _make_loan("L2", "M1", "2024-01-31", "unknown", "S1")
    ]
    library = {
        "issued_status": [
            *january_loans,
            _make_loan("L3", "M1", "2024-2-1", "I1", "S1"),
            _make_loan("L4", "M2", "junk", "I1", "S9"),
        ],
        "books": [_make_book("I1", "2.505")],
        "employees": [("S1", None, None, None, "B1")],
    }
    assert_rows_equal(
        reports.branch_monthly_revenue(spark, write_data_folder(tmp_path, library)),
        ("month", "B1", "2024-01", 2, 1, Decimal("2.51")),
        ("month", "B1", "2024-02", 1, 1, Decimal("2.51")),
        ("month", None, None, 1, 1, Decimal("2.51")),
        ("branch", "B1", None, 3, 1, Decimal("5.02")),
        ("branch", None, None, 1, 1, Decimal("2.51")),
        ("total", None, None, 4, 2, Decimal("7.53")),
    )


def test_loose_return_key_prefers_exact_match_then_smallest_matching_key(
    spark, tmp_path
):
    returns = [
        (f"R{i}", loan_id, None, None, None)
        for i, loan_id in enumerate(["l1", "l1  ", " L1", None])
    ]
    library = {
        "issued_status": [
            _make_loan("L1"),
            _make_loan("l1"),
            _make_loan("L1 "),
            _make_loan(None),
        ],
        "return_status": returns * 2,
    }
    loaded_df = loads.load_returns_loose_keys(
        spark, write_data_folder(tmp_path, library)
    )
    assert_rows_equal(
        loaded_df, *[("R0", "l1", "l1", None), ("R1", "l1  ", "L1", None)] * 2
    )


def test_type_inference_requires_90_percent_castable_values(spark, tmp_path):
    members = [
        (f"{i}.5", "x" if i < 2 else "1", " ", "2024-1-5" if i else "soon")
        for i in range(10)
    ]
    types_df = profiles.type_discovery(
        spark, write_data_folder(tmp_path, {"members": members})
    )
    assert_rows_equal(
        types_df.where("table_name = 'members'").drop("table_name"),
        ("member_id", "decimal(10,2)", 10, 0),
        ("member_name", "string", 10, 0),
        ("member_address", "string", 0, 0),
        ("reg_date", "date", 10, 1),
    )


def test_hidden_character_is_counted_once_per_row(spark, tmp_path):
    names = ["b\xa0\xa0", "a\xa0\t", "e\N{COMBINING ACUTE ACCENT}", "é plain"]
    folder = write_data_folder(
        tmp_path, {"members": [("M1", name, None, None) for name in names]}
    )
    hidden_chars_df = profiles.hidden_characters(spark, folder).select(
        "code_point", "n_rows", "example"
    )
    assert_rows_equal(
        hidden_chars_df,
        ("U+00A0", 2, names[1]),
        ("U+0009", 1, names[1]),
        ("U+0301", 1, names[2]),
    )


def test_repair_priorities_count_rows_as_recoverable_only_without_other_violations(
    spark, tmp_path
):
    library = {
        "branch": [("B1", "S1", None, None), ("B1", "S2", None, None)],
        "employees": [("S1", None, None, None, "B1")],
        "issued_status": [
            _make_loan("L1", clerk="S1"),
            _make_loan("L2", "M9", clerk="S1"),
        ],
        "return_status": [
            (f"R{i}", loan_id, None, None, None)
            for i, loan_id in enumerate(["L1", "L2", None])
        ],
    }
    assert_rows_equal(
        keys.repair_priorities(spark, write_data_folder(tmp_path, library)),
        ("branch", "B1", "key_conflict", 5, 1, 1, 1, 3, 1),
        ("members", "M9", "missing", 2, 0, 0, 0, 0, 2),
    )
