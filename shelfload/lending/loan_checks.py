"""Data quality checks on loans that key and length constraints cannot express."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfload.functions.casts import is_full_match, try_date
from shelfload.functions.text import label
from shelfload.lending.circulation import with_is_open, with_return_summary
from shelfload.lending.tables import BOOKS, LOANS, MEMBERS, RETURNS
from shelfload.operators.conform import get_unambiguous_rows
from shelfload.operators.frames import Tables
from shelfload.operators.joins import join_by_key, lookup
from shelfload.operators.ordering import with_preceding_max

# Each day is compared with a trailing 28-day baseline, provided at least 21 of those days had loans.
BASELINE_DAYS = 28
MIN_ACTIVE_DAYS = 21
LOW_DIVISOR, HIGH_FACTOR = 3, 2

# Loan numbers are sorted in range buckets of size 2**14; nine digits give at most about 61,000 buckets.
NUMBER_BAND_BITS = 14


def find_timeline_violations(staged: Tables) -> DataFrame:
    """Find loans issued before member registration, returned before issue, or returned more than once.

    ``extent`` is the difference in days for the first two violations, and the return count for the third.
    """
    members = get_unambiguous_rows(staged[MEMBERS.name], MEMBERS).select(
        "member_id", "reg_date"
    )
    loans = get_unambiguous_rows(staged[LOANS.name], LOANS).select(
        "issued_id", "issued_member_id", "issued_date"
    )
    loans = with_return_summary(loans, staged[RETURNS.name])
    loans = lookup(
        loans, members, {"issued_member_id": "member_id"}, like=staged[LOANS.name]
    )

    extent_by_violation = {
        "before_registration": F.datediff("reg_date", "issued_date"),
        "returned_before_issue": F.datediff("issued_date", "return_date"),
        "several_returns": F.when(F.col("n_returns") > 1, F.col("n_returns")),
    }
    unpivoted = loans.withColumns(extent_by_violation).unpivot(
        "issued_id", list(extent_by_violation), "violation", "extent"
    )
    return unpivoted.where(F.col("extent") > 0)


def find_status_mismatches(staged: Tables) -> DataFrame:
    """Find books whose yes/no availability status is inconsistent with their open loans."""
    open_loan_counts = (
        with_is_open(
            get_unambiguous_rows(staged[LOANS.name], LOANS), staged[RETURNS.name]
        )
        .where("is_open")
        .groupBy(F.col("issued_book_isbn").alias("isbn"))
        .agg(F.count("*").alias("n_open"))
    )
    expected_status = F.when(F.col("n_open") > 0, "no").otherwise("yes")
    return (
        join_by_key(
            get_unambiguous_rows(staged[BOOKS.name], BOOKS),
            open_loan_counts,
            "isbn",
            "left",
        )
        .where(~label(F.col("status")).eqNullSafe(expected_status))
        .select(
            "isbn",
            "status",
            expected_status.alias("expected_status"),
            F.zeroifnull("n_open").alias("n_open"),
        )
    )


def _parse_loan_number(issued_id: Column) -> Column:
    return F.when(
        is_full_match(issued_id, "L[0-9]{9}"),
        F.substring(issued_id, 2, 9).try_cast("bigint"),
    )


def find_loan_number_gaps(loans: DataFrame, returns: DataFrame) -> DataFrame:
    """Find gaps between the first and last loan number, and count the returns that reference each gap.

    Numbers from both tables are unioned and sorted together to avoid a range join of returns to gaps.
    """
    number = F.col("number")
    is_loan = F.col("is_loan")
    parsed_number = _parse_loan_number(F.col("issued_id")).alias("number")
    loan_numbers = (
        loans.select(parsed_number, F.lit(True).alias("is_loan"))
        .union(returns.select(parsed_number, F.lit(False)))
        .groupBy(number)
        .agg(
            F.bool_or(is_loan).alias("is_loan"), F.count_if(~is_loan).alias("n_returns")
        )
        .dropna()
    )
    bucket = F.shiftright(number, NUMBER_BAND_BITS)
    return (
        with_preceding_max(
            loan_numbers,
            "gap_start",
            F.when(is_loan, number + 1),
            order_by="number",
            band=bucket,
        )
        .where(F.when(is_loan, number - 1).otherwise(number) >= F.col("gap_start"))
        .groupBy("gap_start")
        .agg(
            F.max(F.when(is_loan, number - 1)).alias("gap_end"),
            F.sum(F.when(is_loan, 0).otherwise(F.col("n_returns"))).alias("n_returns"),
        )
        .dropna()
        .select(
            "gap_start",
            "gap_end",
            (F.col("gap_end") - F.col("gap_start") + 1).alias("n_missing"),
            "n_returns",
        )
    )


def detect_volume_anomalies(loans: DataFrame, report_date: date) -> DataFrame:
    """Flag days up to ``report_date`` whose staged loan count is under a third of, or over twice, the trailing average.

    Each daily count is exploded to the later days whose baseline includes it, which also produces rows
    for days with no loans.
    """
    is_current_day = F.col("days_later") == 0
    scaled_count = F.col("n_loans") * BASELINE_DAYS
    n_prior = F.col("n_prior")
    return (
        loans.groupBy("issued_date")
        .count()
        .groupBy(try_date(F.col("issued_date")).alias("day"))
        .agg(F.sum("count").alias("count"))
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_DAYS))))
        .groupBy(F.date_add("day", "days_later").alias("issue_day"))
        .agg(
            F.sum(F.when(is_current_day, F.col("count")).otherwise(0)).alias("n_loans"),
            F.sum(F.when(is_current_day, 0).otherwise(F.col("count"))).alias("n_prior"),
            F.count_if(~is_current_day).alias("n_active_days"),
        )
        .where(
            (F.col("n_active_days") >= MIN_ACTIVE_DAYS)
            & (F.col("issue_day") <= F.lit(report_date))
        )
        .withColumn(
            "alert",
            F.when(scaled_count * LOW_DIVISOR < n_prior, "low").when(
                scaled_count > n_prior * HIGH_FACTOR, "high"
            ),
        )
        .dropna(subset=["alert"])
        .drop("n_active_days")
    )
