"""Loan reports built directly from the staging tables.

Unless noted otherwise, reports read each table through ``get_unambiguous_rows``: exact duplicates are
deduplicated, and rows with a null key or conflicting values for the same key are dropped.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfload.functions.casts import format_year_month, try_date, try_decimal
from shelfload.functions.text import label
from shelfload.lending.tables import BOOKS, BRANCH, EMPLOYEES, LOANS, MEMBERS, RETURNS
from shelfload.operators.changes import join_as_of_day
from shelfload.operators.conform import conform_to_schema, get_unambiguous_rows
from shelfload.operators.frames import Tables, create_local_df
from shelfload.operators.joins import (
    distinct_for_join,
    join_by_key,
    lookup,
    materialize_for_broadcast,
)
from shelfload.operators.ordering import top_per_group, with_preceding_sum

LOAN_PERIOD_DAYS = 30


def with_return_dates(loans: DataFrame, returns: DataFrame) -> DataFrame:
    """Left join loans (unique by key) to each distinct ``return_date``. Fan-out is at most one row per calendar day."""
    return_dates = returns.select(
        "issued_id", try_date(F.col("return_date")).alias("return_date")
    )
    return join_by_key(
        loans, distinct_for_join(return_dates, "issued_id", loans), "issued_id", "left"
    )


def with_is_open(loans: DataFrame, returns: DataFrame) -> DataFrame:
    """Add ``is_open`` to loans (unique by key): true if no staged return references the loan."""
    returned = distinct_for_join(
        returns.select("issued_id"), "issued_id", loans
    ).withColumn("is_open", F.lit(False))
    return join_by_key(loans, returned, "issued_id", "left").fillna({"is_open": True})


def with_return_summary(loans: DataFrame, returns: DataFrame) -> DataFrame:
    """Add ``n_returns`` and the earliest ``return_date`` to loans (unique by key), using only unambiguous returns."""
    returns_by_loan = get_unambiguous_rows(returns, RETURNS).groupBy("issued_id")
    summary = returns_by_loan.agg(
        F.count("*").alias("n_returns"), F.min("return_date").alias("return_date")
    )
    return join_by_key(loans, summary, "issued_id", "left").fillna({"n_returns": 0})


def build_loan_ledger(staged: Tables) -> DataFrame:
    """Build one denormalized, typed row per loan, with its member, book, employee, branch and first return."""
    members = get_unambiguous_rows(staged[MEMBERS.name], MEMBERS).select(
        "member_id", "member_name"
    )
    books = get_unambiguous_rows(staged[BOOKS.name], BOOKS).select(
        "isbn", "book_title", "rental_price"
    )
    employees = lookup(
        get_unambiguous_rows(staged[EMPLOYEES.name], EMPLOYEES).select(
            "emp_id", "emp_name", "branch_id"
        ),
        get_unambiguous_rows(staged[BRANCH.name], BRANCH).select(
            "branch_id", "branch_address"
        ),
        "branch_id",
    )

    # Join returns first, while loans are still partitioned by issued_id, and the widest string columns last.
    loans = with_return_summary(
        get_unambiguous_rows(staged[LOANS.name], LOANS).drop("issued_book_name"),
        staged[RETURNS.name],
    )
    loans = lookup(
        loans, members, {"issued_member_id": "member_id"}, like=staged[LOANS.name]
    )
    loans = lookup(loans, books, {"issued_book_isbn": "isbn"}, like=staged[LOANS.name])
    loans = lookup(
        loans,
        materialize_for_broadcast(employees),
        {"issued_emp_id": "emp_id"},
        like=staged[LOANS.name],
    )
    return loans.select(
        "issued_id",
        "issued_date",
        "member_name",
        "book_title",
        "rental_price",
        "emp_name",
        "branch_id",
        "branch_address",
        "n_returns",
        "return_date",
        F.datediff("return_date", "issued_date").alias("days_out"),
    )


def find_overdue_loans(
    staged: Tables, report_date: date, period_days: int = LOAN_PERIOD_DAYS
) -> DataFrame:
    """Find loans still open past the loan period as of ``report_date``. An undated return closes the loan."""
    returned_later = try_date(F.col("return_date")) > F.lit(report_date)
    returns_to_date = staged[RETURNS.name].where(~returned_later.eqNullSafe(True))
    days_overdue = F.datediff(F.lit(report_date), "issued_date") - period_days
    loans = get_unambiguous_rows(staged[LOANS.name], LOANS).select(
        "issued_id", "issued_member_id", "issued_date"
    )
    past_due_date = loans.withColumn("days_overdue", days_overdue).where(
        F.col("days_overdue") > 0
    )
    # An anti join would run twice: once for loans with a single row and once for loans with duplicates.
    overdue = with_is_open(past_due_date, returns_to_date).where("is_open")
    members = get_unambiguous_rows(staged[MEMBERS.name], MEMBERS).select(
        "member_id", "member_name"
    )
    return lookup(
        overdue, members, {"issued_member_id": "member_id"}, like=staged[LOANS.name]
    ).select(
        "issued_id",
        F.col("issued_member_id").alias("member_id"),
        "member_name",
        "issued_date",
        "days_overdue",
    )


def revenue_by_branch_and_month(staged: Tables) -> DataFrame:
    """Roll up loan count, distinct borrowers and rental revenue by branch and month, by branch, and overall."""
    books = get_unambiguous_rows(staged[BOOKS.name], BOOKS).select(
        "isbn", "rental_price"
    )
    employees = get_unambiguous_rows(staged[EMPLOYEES.name], EMPLOYEES).select(
        "emp_id", "branch_id"
    )
    loans = get_unambiguous_rows(staged[LOANS.name], LOANS).drop(
        "issued_id", "issued_book_name"
    )
    loans = lookup(loans, books, {"issued_book_isbn": "isbn"}, like=staged[LOANS.name])
    loans = lookup(
        loans,
        materialize_for_broadcast(employees),
        {"issued_emp_id": "emp_id"},
        like=staged[LOANS.name],
    )

    grain = F.lit(["month", "branch", "total"])[
        F.grouping("branch_id") + F.grouping("issue_month")
    ]
    totals = (
        loans.withColumn("issue_month", format_year_month(F.col("issued_date")))
        .rollup("branch_id", "issue_month")
        .agg(
            grain.alias("grain"),
            F.count("*").alias("n_loans"),
            F.count_distinct("issued_member_id").alias("n_members"),
            F.sum("rental_price").alias("revenue"),
        )
    )
    # A rollup over empty input has no grand total row, so add a placeholder.
    grand_total = create_local_df(loans.sparkSession, [("total",)], "grain string")
    return (
        totals.unionByName(grand_total, allowMissingColumns=True)
        .groupBy("grain", "branch_id", "issue_month")
        .agg(
            F.zeroifnull(F.max("n_loans")).alias("n_loans"),
            F.zeroifnull(F.max("n_members")).alias("n_members"),
            F.zeroifnull(F.max("revenue")).cast("decimal(20,2)").alias("revenue"),
        )
    )


def top_books(staged: Tables, k: int = 10) -> DataFrame:
    """Return the ``k`` most borrowed books per category, with loan and distinct borrower counts."""
    loan_counts = (
        get_unambiguous_rows(staged[LOANS.name], LOANS)
        .groupBy(F.col("issued_book_isbn").alias("isbn"))
        .agg(
            F.count("*").alias("n_loans"),
            F.count_distinct("issued_member_id").alias("n_members"),
        )
    )
    books = get_unambiguous_rows(staged[BOOKS.name], BOOKS).withColumn(
        "category", label(F.col("category"))
    )
    top_k = top_per_group(
        join_by_key(books, loan_counts, "isbn"),
        ["category"],
        [F.desc("n_loans"), "isbn"],
        k,
    )
    return top_k.select(
        "category", "rank_no", "isbn", "book_title", "n_loans", "n_members"
    )


def activity_by_member(staged: Tables) -> DataFrame:
    """Aggregate loans, distinct books, open loans and first and last loan date per member, including inactive members."""
    activity = (
        with_is_open(
            get_unambiguous_rows(staged[LOANS.name], LOANS), staged[RETURNS.name]
        )
        .groupBy(F.col("issued_member_id").alias("member_id"))
        .agg(
            F.count("*").alias("n_loans"),
            F.count_distinct("issued_book_isbn").alias("n_books"),
            F.count_if("is_open").alias("n_open"),
            F.min("issued_date").alias("first_loan"),
            F.max("issued_date").alias("last_loan"),
        )
    )
    members = get_unambiguous_rows(staged[MEMBERS.name], MEMBERS).select("member_id")
    return join_by_key(members, activity, "member_id", "left").fillna(0)


def open_loans_by_day(staged: Tables) -> DataFrame:
    """Count loans opened, closed and still open at end of day, for each day with activity.

    A loan closes on its first return dated on or after its issue date. Undated loans are excluded.
    """
    loans = get_unambiguous_rows(staged[LOANS.name], LOANS).dropna(
        subset=["issued_date"]
    )
    close_date = F.when(
        F.col("return_date") >= F.col("issued_date"), F.col("return_date")
    )
    daily_counts = (
        with_return_dates(loans, staged[RETURNS.name])
        .groupBy("issued_id", "issued_date")
        .agg(F.min(close_date).alias("closed_on"))
        .select(
            F.posexplode(F.array("issued_date", "closed_on")).alias(
                "closes", "event_day"
            )
        )
        .dropna()
        .groupBy("event_day")
        .agg(
            F.sum(1 - F.col("closes")).alias("n_opened"),
            F.sum("closes").alias("n_closed"),
        )
    )
    net_change = F.col("n_opened") - F.col("n_closed")
    running_totals = with_preceding_sum(
        daily_counts,
        "n_open",
        net_change,
        order_by="event_day",
        band=F.year("event_day"),
    )
    return running_totals.withColumn("n_open", F.col("n_open") + net_change)


def prices_at_issue(loans: DataFrame, book_updates: DataFrame) -> DataFrame:
    """As-of join each staged loan to the catalogue rental price in effect at the start of its issue date."""
    prices = book_updates.select(
        F.col("isbn").alias("issued_book_isbn"),
        F.col("exported_at").alias("priced_at"),
        "update_id",
        try_decimal(F.col("rental_price")).alias("rental_price"),
    )
    loan_columns = ["issued_id", "issued_book_isbn", "issued_date"]
    priced_loans = join_as_of_day(
        get_unambiguous_rows(loans, LOANS).select(*loan_columns),
        prices,
        key="issued_book_isbn",
        day="issued_date",
        time="priced_at",
        sequence="update_id",
        like=conform_to_schema(loans, LOANS),
    )
    return priced_loans.select("issued_id", "issued_date", "priced_at", "rental_price")
