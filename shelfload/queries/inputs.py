"""Shared inputs and output locations for the predefined jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfload.declarations import Table
from shelfload.lending.tables import LIBRARY
from shelfload.sources.namespace import Namespace
from shelfload.sources.parquet import read_tables
from shelfload.sources.scratch import new_scratch_path

MEMBERS_NEXT = "members_next"
BOOK_UPDATES = "book_updates"
# For each book, the latest update as ordered by these columns takes precedence.
UPDATE_ORDER = ("exported_at", "update_id")

REPORT_DAY = date(2024, 12, 31)


def read_staged(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[str, DataFrame]:
    """Read the staged data for the given tables, defaulting to all six library tables."""
    return read_tables(spark, data_dir, [table.name for table in tables or LIBRARY])


def output(spark: SparkSession, target: str | None) -> Namespace:
    return Namespace(spark, target or new_scratch_path(spark, "output"))
