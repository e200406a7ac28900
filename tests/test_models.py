"""Tests for held-out model accuracy and data leakage. All people and books are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from statistics import median
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from shelfload.lending.people import find_near_duplicate_members
from shelfload.lending.tables import BOOKS, LOANS, MEMBERS, RETURNS
from shelfload.models.anomalies import score_loans
from shelfload.models.category import predict_categories
from shelfload.models.column_matching import match_columns
from shelfload.models.late_returns import predict_late_returns
from shelfload.models.linkage import link_members
from shelfload.models.price import predict_prices
from shelfload.queries import predictions
from shelfload.queries.inputs import REPORT_DAY, read_staged
from shelfload.queries.shared_sql import amount, day, label, deduplicated_rows
from shelfload.sources.csv_folder import read_folder
from tests.made_up_data import format_csv_record
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    row_multiset,
    make_staged_tables,
    texts,
    write_files,
)

LATE_LOANS_SQL = f"""
    SELECT issued_id,
           CASE WHEN issued_on <= DATE '2024-11-30'
                THEN count(*) FILTER ({day("return_date")} - issued_on BETWEEN 0 AND 30) = 0 END AS is_late
    FROM (SELECT issued_id, {day("issued_date")} AS issued_on FROM {deduplicated_rows("issued_status")})
    LEFT JOIN return_status USING (issued_id) WHERE issued_on >= DATE '2024-01-01' GROUP BY issued_id, issued_on"""


@pytest.fixture
def medium_dir(samples) -> str:
    return str(samples / "sf0.01")


def _make_books(spark, *rows: tuple[str | None, str | None]):
    """Build a DataFrame of books with the same title and author, one per (category, price) pair."""
    editions = [
        (f"I{i}", "Red Kite", *row, None, "Ann Ito", None) for i, row in enumerate(rows)
    ]
    return texts(spark, BOOKS.columns, *editions)


def test_category_model_beats_majority_class_baseline(spark, medium_dir, namespace):
    books = [
        row
        for row in predictions.impute_book_category(
            spark, medium_dir, namespace.path
        ).collect()
        if row[1]
    ]
    accuracy = sum(actual == predicted for _, actual, predicted in books) / len(books)
    baseline = max(Counter(actual for _, actual, _ in books).values()) / len(books)
    assert accuracy > baseline + 0.5
    assert tuple(namespace.read("quality").first()) == pytest.approx(
        (len(books), accuracy, baseline)
    )


def test_price_model_beats_median_baseline(spark, medium_dir, namespace):
    books = (
        predictions.impute_rental_price(spark, medium_dir, namespace.path)
        .dropna(subset=["known_price"])
        .collect()
    )
    median_price = median(book.known_price for book in books)
    error = median(
        abs(float(book.known_price) - book.predicted_price) for book in books
    )
    baseline = float(median(abs(book.known_price - median_price) for book in books))
    assert error < 0.5 * baseline
    assert tuple(namespace.read("quality").first()) == pytest.approx(
        (len(books), error, baseline), abs=0.01
    )


@pytest.mark.parametrize(
    "predict, own_values",
    [
        (predict_categories, [("crime", "1"), ("poetry", "1"), (None, "1")]),
        (predict_prices, [("crime", "1"), ("crime", "9000"), ("crime", None)]),
    ],
)
def test_book_label_does_not_leak_into_own_prediction(spark, predict, own_values):
    other_values = [("crime", "3"), ("poetry", "5"), (None, None)]
    predicted = {
        predict(_make_books(spark, values, *other_values))
        .where("isbn = 'I0'")
        .first()[2]
        for values in own_values
    }
    assert len(predicted) == 1 and None not in predicted


@pytest.mark.parametrize(
    "predict, learned", [(predict_categories, "crime"), (predict_prices, 3.0)]
)
def test_single_labelled_book_yields_predictions_for_all_others(
    spark, predict, learned
):
    unlabelled = [(f"X{i}", *[None] * 6) for i in range(12)]
    books_df = _make_books(spark, ("crime", "3")).union(
        texts(spark, BOOKS.columns, *unlabelled)
    )
    assert {row[0]: row[2] for row in predict(books_df).collect()} == {"I0": None} | {
        row[0]: learned for row in unlabelled
    }


def test_common_publisher_disambiguates_rare_categories(spark):
    def make_book(
        number: int, category: str | None, author: str | None, publisher: str | None
    ) -> tuple:
        return f"I{number}", None, category, None, None, author, publisher

    # Only the publisher distinguishes the author's two categories, each of which is under 1% of its publisher's books.
    common = [
        make_book(number, "crime", None, "Kiln" if number % 2 else "Owl")
        for number in range(10, 1010)
    ]
    rare = [
        make_book(1, "atlas", "Ann Ito", "Kiln"),
        make_book(2, "poetry", "Ann Ito", "Owl"),
    ]
    unlabelled = [
        make_book(3, None, "Ann Ito", "Kiln"),
        make_book(4, None, "Ann Ito", "Owl"),
    ]
    same_title_books = [
        (isbn, "Salt Road North", *rest) for isbn, _, *rest in [*rare, *unlabelled]
    ]
    predicted_df = predict_categories(
        texts(spark, BOOKS.columns, *common, *same_title_books)
    ).where("known_category IS NULL")
    assert_rows_equal(predicted_df, ("I3", None, "atlas"), ("I4", None, "poetry"))


def test_price_model_uses_leave_one_out_when_all_labels_share_a_fold(spark):
    isbns = [
        row[0]
        for row in spark.range(99)
        .selectExpr("string(id) AS id")
        .where("pmod(hash(id), 5) = 0")
        .take(3)
    ]
    priced_books = [
        (isbn, None, None, price, None, None, None)
        for isbn, price in zip(isbns, ["100", "400", "1600"])
    ]
    books_df = texts(spark, BOOKS.columns, *priced_books)
    predicted = dict(
        predict_prices(books_df).select("isbn", "predicted_price").collect()
    )
    assert [predicted[isbn] for isbn in isbns] == pytest.approx(
        [800, 400, 200], abs=0.02
    )


def test_late_return_model_exceeds_auc_threshold(spark, medium_dir, namespace):
    loans = (
        predictions.late_return_model(spark, medium_dir, namespace.path)
        .dropna()
        .toArrow()
        .to_pandas()
    )
    n_late = loans.is_late.sum()
    n_on_time = (~loans.is_late).sum()
    auc = (loans.late_risk.rank()[loans.is_late].sum() - n_late * (n_late + 1) / 2) / (
        n_late * n_on_time
    )
    assert auc > 0.68
    assert namespace.read("quality").first().auc == pytest.approx(auc)


def test_late_risk_ignores_returns_in_scoring_period(spark, sample_dir):
    staged = read_staged(spark, sample_dir)
    prior_returns_df = (
        staged[RETURNS.name].where(F.trim("return_date") < "2024").repartition(3)
    )
    scores_with_all_returns, scores_with_prior_returns = (
        row_multiset(
            predict_late_returns(tables, date(2024, 1, 1), REPORT_DAY).drop("is_late")
        )
        for tables in (staged, staged | {RETURNS.name: prior_returns_df})
    )
    assert scores_with_all_returns == scores_with_prior_returns


def test_match_columns_uses_values_and_ignores_headers(
    spark, sample_dir, medium_dir, tmp_path
):
    held_out_rows = read_staged(spark, medium_dir, LOANS)[LOANS.name].tail(200)
    lines = [
        format_csv_record([*LOANS.columns, "unused"]),
        *[format_csv_record(row[::-1]) + "," for row in held_out_rows],
    ]
    csv_input = read_folder(spark, write_files(tmp_path, {"log.csv": "\n".join(lines)}))
    matches = (
        match_columns(read_staged(spark, sample_dir, LOANS)[LOANS.name], csv_input)
        .sort("column_no")
        .collect()
    )
    assert [row.matched_column for row in matches] == [*LOANS.columns[::-1], None]
    assert (
        all(0.8 < row.confidence <= 1 for row in matches[:-1])
        and matches[-1].confidence is None
    )


def test_linkage_matches_reissued_ids_but_not_other_household_members(spark):
    rng = random.Random(0)

    def make_random_word() -> str:
        return "".join(rng.choices(ascii_lowercase, k=7))

    households = [
        (make_random_word(), f"{i} {make_random_word()} Row") for i in range(150)
    ]
    old_rows = [
        (
            f"M{i}",
            f"{make_random_word()} {surname}",
            address,
            str(date(2015, 1, 1) + timedelta(rng.randrange(3000))),
        )
        for i, (surname, address) in enumerate(households * 2)
    ]
    new_rows = [
        (f"new {member_id}", name[1:], address, reg_date)
        for member_id, name, address, reg_date in old_rows[:40]
    ] + old_rows[40:]
    pairs_df = link_members(
        {
            "old": texts(spark, MEMBERS.columns, *old_rows),
            "new": texts(spark, MEMBERS.columns, *new_rows),
        }
    )

    linked_pairs = [
        (row.member_a, row.member_b)
        for row in pairs_df.where("match_probability > 0.5").collect()
    ]
    assert {
        tuple(member_id.removeprefix("new ") for member_id in pair)
        for pair in linked_pairs
    } == {(row[0], row[0]) for row in old_rows}


def test_unrelated_record_does_not_displace_candidate_pair(spark):
    pair = [
        ("M2", "Johanna Smith", "4 Elm Row", "2020-1-5"),
        ("M3", "Johana Smith", "4 Elm Rw", "2020-1-5"),
    ]
    members_df = texts(
        spark, MEMBERS.columns, ("M1", "Peter Smith", "9 Quay", "2020-1-5"), *pair
    )
    assert_rows_equal(
        link_members({"all": members_df}).select("member_a", "member_b"), ("M2", "M3")
    )


def test_linkage_scores_pairs_with_same_address_and_registration_date_regardless_of_name(
    spark,
):
    names = {"M1": "Johanna Smith", "M2": None, "M3": " ", "M4": "Johanna Baker"}
    candidates = [
        (member_id, name, "4 Elm Row", "2020-1-5") for member_id, name in names.items()
    ]
    unmatched_keys = [
        ("4 Elm Row", "2020-1-6"),
        ("9 Quay", "2020-1-5"),
        *[("4 Elm Row", None), (None, "2020-1-5")] * 2,
    ]
    non_candidates = [(f"N{i}", None, *key) for i, key in enumerate(unmatched_keys)]
    scored_df = link_members(
        {"all": texts(spark, MEMBERS.columns, *candidates, *non_candidates)}
    )
    assert_rows_equal(
        scored_df.dropna(subset="match_probability").select("member_a", "member_b"),
        *combinations(names, 2),
    )


def test_linkage_scores_all_near_duplicate_pairs(spark, awkward_dir):
    members_df = read_staged(spark, awkward_dir, MEMBERS)[MEMBERS.name]
    scored_pairs = row_multiset(
        link_members({"all": members_df}).select("member_a", "member_b")
    )
    assert (
        row_multiset(find_near_duplicate_members(members_df).drop("distance"))
        <= scored_pairs
    )


def test_score_loans_ranks_anomalies_first_and_excludes_invalid_loans(spark):
    def make_loan(
        number: int,
        title: str = "Red Kite",
        issued_date: str = "2024-03-01",
        member_id: str = "M1",
    ) -> tuple:
        return f"L{number:04}", member_id, title, issued_date, "I1", "S1"

    anomalous_loans = [
        make_loan(90, title="Salt"),
        make_loan(91, issued_date="01/03/2024"),
        make_loan(92, member_id="M2"),
    ]
    invalid_loans = [
        make_loan(95, member_id="M9"),
        make_loan(96),
        make_loan(96),
        make_loan(97, title="x" * 101),
    ]
    library = {
        "issued_status": [*map(make_loan, range(90)), *anomalous_loans, *invalid_loans],
        "members": [("M1", None, None, "2020-01-01"), ("M2", None, None, "2024-06-01")],
        "books": [("I1", "Red Kite", *[None] * 5)],
        "employees": [("S1", *[None] * 4)],
    }
    scores_by_id = {
        row.issued_id: row
        for row in score_loans(make_staged_tables(spark, library)).collect()
    }
    assert len(scores_by_id) == 93
    assert {
        issued_id for issued_id, row in scores_by_id.items() if row.rank_no <= 3
    } == {row[0] for row in anomalous_loans}
    assert (scores_by_id["L0090"].main_reason, scores_by_id["L0092"].main_reason) == (
        "title",
        "issued_before_joining",
    )
    assert tuple(scores_by_id["L0001"]) == ("L0001", 0.0, 4, None)


@pytest.mark.parametrize(
    "job, known",
    [
        (
            predictions.impute_book_category,
            f"SELECT isbn, {label('category')} known_category FROM {deduplicated_rows('books')}",
        ),
        (
            predictions.impute_rental_price,
            f"SELECT isbn, {amount('rental_price')} known_price FROM {deduplicated_rows('books')}",
        ),
        (predictions.late_return_model, LATE_LOANS_SQL),
    ],
    ids=["category", "price", "lateness"],
)
def test_every_edge_case_row_gets_a_prediction(
    spark, awkward_dir, no_broadcasts, job, known
):
    result_df = job(spark, awkward_dir)
    prediction_col = result_df.columns[-1]
    assert_matches_sql(
        result_df.dropna(subset=[prediction_col]).drop(prediction_col),
        known,
        awkward_dir,
    )


@pytest.mark.parametrize(
    "job, score, highest",
    [
        (predictions.member_linkage_model, "match_probability", 1),
        (predictions.loan_anomaly_scores, "anomaly_score", 100),
    ],
)
def test_edge_case_scores_stay_in_range(
    spark, awkward_dir, no_broadcasts, job, score, highest
):
    assert_rows_equal(
        job(spark, awkward_dir).select(F.col(score).between(0, highest)).distinct(),
        (True,),
    )


@pytest.mark.parametrize(
    "job",
    [
        predictions.impute_book_category,
        predictions.impute_rental_price,
        predictions.late_return_model,
        predictions.match_unknown_columns,
        predictions.member_linkage_model,
        predictions.loan_anomaly_scores,
    ],
)
def test_empty_tables_produce_no_predictions(spark, empty_dir, job):
    assert_rows_equal(job(spark, empty_dir))
