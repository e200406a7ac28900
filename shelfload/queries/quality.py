"""Data quality checks and repairs beyond key and length constraints: ISBNs, titles, prices, timelines and people."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfload.lending import catalogue, loan_checks, people
from shelfload.lending.tables import BOOKS, BRANCH, EMPLOYEES, LOANS, MEMBERS, RETURNS
from shelfload.queries.inputs import REPORT_DAY, output, read_staged
from shelfload.sources.parquet import read_table


def isbn_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each catalogue key is a valid ISBN-13."""
    return catalogue.validate_isbns(read_table(spark, data_dir, BOOKS.name))


def repair_loan_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest catalogue matches for loan ISBNs that are formatted differently or have one wrong digit."""
    return catalogue.suggest_isbn_corrections(
        *read_staged(spark, data_dir, LOANS, BOOKS).values()
    )


def title_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loan titles that do not match the catalogue entry for their ISBN."""
    return catalogue.find_title_mismatches(
        *read_staged(spark, data_dir, LOANS, BOOKS).values()
    )


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find works listed in the catalogue under multiple ISBNs."""
    return catalogue.find_works_with_multiple_isbns(
        read_table(spark, data_dir, BOOKS.name)
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rental prices that cast successfully but are outliers within their category."""
    return catalogue.find_price_outliers(read_table(spark, data_dir, BOOKS.name))


def loan_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans issued before the member registered, returned before their issue date, or returned more than once."""
    return loan_checks.find_timeline_violations(
        read_staged(spark, data_dir, LOANS, RETURNS, MEMBERS)
    )


def availability_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find books whose yes/no availability status is inconsistent with their open loans."""
    return loan_checks.find_status_mismatches(
        read_staged(spark, data_dir, BOOKS, LOANS, RETURNS)
    )


def loan_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the exported loan ID sequence and count the returns that reference the missing IDs."""
    return loan_checks.find_loan_number_gaps(
        *read_staged(spark, data_dir, LOANS, RETURNS).values()
    )


def daily_volume_alerts(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Flag days with unusually low or high loan volume, which may indicate missing or duplicate deliveries."""
    return loan_checks.detect_volume_anomalies(
        read_table(spark, data_dir, LOANS.name), report_day
    )


def near_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of members at the same address whose names are within a small edit distance."""
    return people.find_near_duplicate_members(read_table(spark, data_dir, MEMBERS.name))


def duplicate_member_clusters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster duplicate member records by transitive matches and write each record's survivor ID."""
    clusters_df = people.cluster_duplicate_members(
        read_table(spark, data_dir, MEMBERS.name)
    )
    return output(spark, target).replace("member_survivors", clusters_df)


def manager_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each employee's reporting line, flagging missing managers and cycles."""
    return people.resolve_reporting_lines(
        *read_staged(spark, data_dir, EMPLOYEES, BRANCH).values()
    )
