"""Library circulation reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfload.lending import circulation
from shelfload.lending.tables import BOOKS, EMPLOYEES, LOANS, MEMBERS, RETURNS
from shelfload.queries.inputs import BOOK_UPDATES, REPORT_DAY, output, read_staged
from shelfload.sources.parquet import read_tables


def loan_ledger(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join the six staged tables and write a typed, denormalized table with one row per loan."""
    return output(spark, target).replace(
        "loan_ledger", circulation.build_loan_ledger(read_staged(spark, data_dir))
    )


def overdue_loans(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Return open loans that exceed the 30-day loan period as of ``report_day``."""
    return circulation.find_overdue_loans(
        read_staged(spark, data_dir, LOANS, RETURNS, MEMBERS), report_day
    )


def branch_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loans, borrowers and rental revenue by branch and month, with branch subtotals and a grand total."""
    return circulation.revenue_by_branch_and_month(
        read_staged(spark, data_dir, LOANS, EMPLOYEES, BOOKS)
    )


def top_books_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most borrowed books in each category."""
    return circulation.top_books(read_staged(spark, data_dir, LOANS, BOOKS))


def member_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loan activity per member, including members with no loans."""
    return circulation.activity_by_member(
        read_staged(spark, data_dir, MEMBERS, LOANS, RETURNS)
    )


def daily_open_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open loans at the end of each day."""
    return circulation.open_loans_by_day(read_staged(spark, data_dir, LOANS, RETURNS))


def loan_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's price from the latest catalogue update as of its issue date."""
    return circulation.prices_at_issue(
        *read_tables(spark, data_dir, [LOANS.name, BOOK_UPDATES]).values()
    )
