"""Jobs that load staged data into typed tables."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfload.declarations import Table, with_loose_keys
from shelfload.lending.tables import (
    BOOKS,
    BRANCH,
    EMPLOYEES,
    LIBRARY,
    LOANS,
    MEMBERS,
    RETURNS,
)
from shelfload.operators import conform
from shelfload.operators.constraints import with_resolved_parent_key
from shelfload.operators.rows import latest_rows
from shelfload.plans import load, quarantine, refresh
from shelfload.queries.inputs import (
    BOOK_UPDATES,
    MEMBERS_NEXT,
    UPDATE_ORDER,
    output,
    read_staged,
)
from shelfload.sources.parquet import read_table, read_tables

DATED_TABLES = (MEMBERS, LOANS, RETURNS)


def _load(
    spark: SparkSession, data_dir: str, table: Table, target: str | None
) -> DataFrame:
    return load.load_table(
        read_table(spark, data_dir, table.name), table, output(spark, target)
    )


def load_branch(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the staged branches. All columns are strings and pass through unchanged."""
    return _load(spark, data_dir, BRANCH, target)


def load_employees(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the staged employees, casting the salary to decimal."""
    return _load(spark, data_dir, EMPLOYEES, target)


def load_books(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the staged books, casting the rental price to decimal."""
    return _load(spark, data_dir, BOOKS, target)


def load_members(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the staged members, parsing the registration date."""
    return _load(spark, data_dir, MEMBERS, target)


def load_issued_status(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the staged loans, parsing the issue date."""
    return _load(spark, data_dir, LOANS, target)


def load_return_status(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the loans, then the staged returns that have a matching loan."""
    target_path = output(spark, target).path
    _load(spark, data_dir, LOANS, target_path)
    return _load(spark, data_dir, RETURNS, target_path)


def load_returns_loose_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load returns that match a loan ignoring case and trailing spaces, using the matched loan's ID."""
    returns, loans = read_staged(spark, data_dir, RETURNS, LOANS).values()
    resolved = with_resolved_parent_key(
        conform.conform_to_schema(returns, RETURNS),
        loans,
        RETURNS.key_to(LOANS),
        "spelling",
    )
    matched_returns = resolved.dropna(subset="spelling").select(
        "return_id",
        F.col("issued_id").alias("staged_issued_id"),
        F.col("spelling").alias("issued_id"),
        "return_date",
    )
    return output(spark, target).replace(RETURNS.name, matched_returns)


def refresh_all(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild all six typed tables and publish them only if all key and length constraints pass."""
    return refresh.refresh(read_staged(spark, data_dir), LIBRARY, output(spark, target))


def refresh_refusal_reasons(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Attempt an atomic refresh and report each violated constraint with its row count and an example value.

    The report is also written to the ``reports`` namespace under the target.
    """
    store = output(spark, target)
    report_store = output(spark, f"{store.path}/reports")
    refresh.refresh(read_staged(spark, data_dir), LIBRARY, store, report_store)
    return report_store.read(refresh.VIOLATIONS_REPORT)


def refresh_with_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the valid rows of all six tables and quarantine invalid rows along with their dependent rows."""
    return quarantine.refresh_with_quarantine(
        read_staged(spark, data_dir), LIBRARY, output(spark, target)
    )


def refresh_loose_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh with quarantine, ignoring case and trailing spaces in foreign keys, and count matches by key and type."""
    tables = with_loose_keys(LIBRARY)
    return quarantine.refresh_with_match_counts(
        read_staged(spark, data_dir), tables, output(spark, target)
    )


def replay_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh with quarantine, then release the loans and returns unblocked by late-arriving members and books."""
    store = output(spark, target)
    quarantine.refresh_with_quarantine(read_staged(spark, data_dir), LIBRARY, store)
    members, updates = read_tables(
        spark, data_dir, [MEMBERS_NEXT, BOOK_UPDATES]
    ).values()
    late_arrivals = {
        MEMBERS.name: members,
        BOOKS.name: latest_rows(updates, BOOKS.primary_key, UPDATE_ORDER),
    }
    return quarantine.release_quarantined(
        late_arrivals, LIBRARY, output(spark, store.path)
    )


def refresh_resume(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Simulate a restart: interrupt the six-table load at the loans table, then resume from its recorded progress."""
    staged = read_staged(spark, data_dir)
    target_path = output(spark, target).path
    load_id = uuid4().hex
    load.resume_load(
        staged,
        LIBRARY,
        output(spark, target_path),
        lambda table_name: table_name == LOANS.name,
        load_id,
    )
    load.resume_load(staged, LIBRARY, output(spark, target_path), load_id=load_id)
    return load.load_progress(LIBRARY, output(spark, target_path), load_id)


def strict_date_check(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse date columns strictly, writing only tables with no invalid dates and reporting any failures."""
    return load.convert_dates_strictly(
        read_staged(spark, data_dir, *DATED_TABLES), DATED_TABLES, output(spark, target)
    )


def drop_empty_columns(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Drop all-null columns from the staged tables and write the affected tables."""
    return load.drop_empty_columns(read_staged(spark, data_dir), output(spark, target))


def cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the amount and date strings that the lenient load silently casts to null."""
    tables = [table for table in LIBRARY if table.converted_fields]
    return conform.cast_losses(read_staged(spark, data_dir, *tables), tables)


def date_format_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the format of each distinct date string and flag ambiguous dates."""
    return conform.detect_date_formats(
        read_staged(spark, data_dir, *DATED_TABLES), DATED_TABLES
    )
