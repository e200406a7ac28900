"""Data quality checks and corrections for the staged book catalogue and the book fields denormalized onto loans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfload.functions.isbn import (
    ISBN_LENGTH,
    has_valid_check_digit,
    normalize_isbn,
    one_digit_masks,
    extract_isbn_digits,
)
from shelfload.functions.text import folded
from shelfload.lending.tables import BOOKS
from shelfload.operators.conform import get_unambiguous_rows
from shelfload.operators.frames import spread
from shelfload.operators.joins import (
    drop_matched,
    join_by_key,
    lookup,
    materialize_for_broadcast,
)
from shelfload.operators.ordering import with_preceding_sum

# A price is an outlier if it is more than this many interquartile ranges below Q1 or above Q3.
IQR_MULTIPLIER = 3


def validate_isbns(books_df: DataFrame) -> DataFrame:
    """Classify each distinct raw ISBN as 'valid', 'bad_check_digit' or 'bad_format'."""
    digits = F.col("digits")
    is_valid = has_valid_check_digit(digits)
    status = (
        F.when(digits.isNull(), "bad_format")
        .when(is_valid, "valid")
        .otherwise("bad_check_digit")
    )
    return (
        books_df.dropna(subset=["isbn"])
        .groupBy("isbn")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("digits", normalize_isbn(F.col("isbn")))
        .select("isbn", digits, status.alias("verdict"), "n_rows")
    )


def _blocking_keys(isbn_col: str) -> Column:
    """Explode an ISBN into (key_no, search_key) rows: its 13 digits as key 0, then each one-digit mask."""
    keys = F.transform(
        F.array(extract_isbn_digits(F.col(isbn_col))),
        lambda digits: F.when(
            digits.isNotNull(), F.array_prepend(one_digit_masks(digits), digits)
        ),
    )
    return F.posexplode_outer(keys[0]).alias("key_no", "search_key")


def suggest_isbn_corrections(loans_df: DataFrame, books_df: DataFrame) -> DataFrame:
    """Match each loan ISBN missing from the catalogue to entries that differ by at most one digit.

    ISBNs are joined on blocking keys, with the catalogue pre-aggregated per key to avoid generating candidate pairs.
    A correction is suggested only if there is exactly one candidate.
    """
    catalogue_df = books_df.select("isbn").distinct()
    loan_counts_df = (
        loans_df.groupBy(F.col("issued_book_isbn").alias("isbn"))
        .agg(F.count("*").alias("n_loans"))
        .dropna()
    )
    unmatched_df = materialize_for_broadcast(
        join_by_key(loan_counts_df, catalogue_df, "isbn", "left_anti")
    )
    index_df = (
        spread(catalogue_df)
        .select("isbn", _blocking_keys("isbn"))
        .groupBy("search_key")
        .agg(F.count("*").alias("n_found"), F.min("isbn").alias("found"))
    )

    def aggregate_matches(condition: Column, rule: str) -> Column:
        n_matches = F.sum(F.when(condition, F.col("n_found")))
        min_isbn = F.min(F.when(condition, F.col("found")))
        return F.when(
            n_matches > 0,
            F.struct(
                F.lit(rule).alias("rule"), n_matches.alias("n"), min_isbn.alias("first")
            ),
        )

    best_match = F.coalesce(
        aggregate_matches(F.col("key_no") == 0, "same_digits"),
        aggregate_matches(F.col("key_no") > 0, "one_digit"),
    )
    return (
        lookup(
            unmatched_df.select("*", _blocking_keys("isbn")),
            index_df,
            "search_key",
            growth=ISBN_LENGTH + 1,
        )
        .groupBy("isbn", "n_loans")
        .agg(best_match.alias("best"))
        .select(
            F.col("isbn").alias("issued_book_isbn"),
            F.coalesce("best.rule", F.lit("none")).alias("match_rule"),
            F.zeroifnull("best.n").alias("n_candidates"),
            F.when(F.col("best.n") == 1, F.col("best.first")).alias("repaired_isbn"),
            "n_loans",
        )
    )


def find_title_mismatches(loans_df: DataFrame, books_df: DataFrame) -> DataFrame:
    """Return loan titles that match no catalogue title for their ISBN, ignoring case and spacing."""
    catalogue_df = books_df.withColumn("title_key", folded(F.col("book_title"))).dropna(
        subset=["title_key"]
    )
    grouped_loans = loans_df.groupBy(
        F.col("issued_book_isbn").alias("isbn"), "issued_book_name"
    )
    loan_counts_df = grouped_loans.agg(F.count("*").alias("n_loans"))
    loan_titles_df = materialize_for_broadcast(loan_counts_df).withColumn(
        "title_key", folded(F.col("issued_book_name"))
    )
    unmatched_df = drop_matched(
        loan_titles_df.where(F.trim("issued_book_name") != ""),
        catalogue_df,
        ["isbn", "title_key"],
    )
    catalogue_titles_df = catalogue_df.groupBy("isbn").agg(
        F.min("book_title").alias("catalogue_title")
    )
    mismatches_df = lookup(
        unmatched_df, catalogue_titles_df, "isbn", "inner", like=loan_titles_df
    )
    return mismatches_df.select(
        "isbn", "issued_book_name", "catalogue_title", "n_loans"
    )


def find_works_with_multiple_isbns(books_df: DataFrame) -> DataFrame:
    """Return (title, author) pairs that have more than one ISBN, ignoring case and spacing."""
    group_keys = ["title_key", "author_key"]
    return (
        books_df.withColumns(
            {
                "title_key": folded(F.col("book_title")),
                "author_key": folded(F.col("author")),
            }
        )
        .dropna(subset=[*group_keys, "isbn"])
        .groupBy(*group_keys)
        .agg(
            F.count_distinct("isbn").alias("n_isbns"),
            F.min("isbn").alias("first_isbn"),
            F.count_distinct("publisher").alias("n_publishers"),
        )
        .where(F.col("n_isbns") > 1)
    )


def find_price_outliers(books_df: DataFrame) -> DataFrame:
    """Return books whose price is an IQR outlier within their category. Categories are not normalized.

    The quartiles are exact, computed from cumulative counts over each category's distinct prices.
    """
    price = F.col("rental_price")
    prices_df = (
        get_unambiguous_rows(books_df, BOOKS)
        .dropna(subset=["rental_price"])
        .select("isbn", "category", price)
    )
    price_counts_df = materialize_for_broadcast(
        prices_df.groupBy("category", price).count()
    )
    cumulative_df = with_preceding_sum(
        price_counts_df,
        "n_cheaper",
        F.col("count"),
        order_by="rental_price",
        band=F.floor(price / 1000),
        group=["category"],
    )
    totals_df = price_counts_df.groupBy("category").agg(F.sum("count").alias("n_books"))

    def compute_quartile(quartile: int) -> Column:
        return F.max(
            F.when(F.col("n_cheaper") * 4 < F.col("n_books") * quartile, price)
        ).alias(f"q{quartile}")

    with_totals_df = lookup(
        cumulative_df,
        totals_df,
        "category",
        null_matches_null=True,
        like=price_counts_df,
    )
    quartiles_df = with_totals_df.groupBy("category").agg(
        compute_quartile(1), compute_quartile(3)
    )
    q1, q3 = F.col("q1"), F.col("q3")
    is_in_range = price.between(
        q1 - (q3 - q1) * IQR_MULTIPLIER, q3 + (q3 - q1) * IQR_MULTIPLIER
    )
    return lookup(
        prices_df,
        materialize_for_broadcast(quartiles_df),
        "category",
        null_matches_null=True,
        like=books_df,
    ).where(~is_in_range)
