"""Maintenance jobs for subsequent exports: compare, replace, merge, reload, purge and sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfload.lending.people import merge_members
from shelfload.lending.tables import BOOKS, LIBRARY, LOANS, MEMBERS, RETURNS
from shelfload.operators import changes
from shelfload.operators.conform import conform_to_schema, get_unambiguous_rows
from shelfload.operators.frames import union_all
from shelfload.operators.joins import find_missing_keys
from shelfload.plans import maintain
from shelfload.plans.load import load_table
from shelfload.plans.sample import publish_sample
from shelfload.queries.inputs import (
    BOOK_UPDATES,
    MEMBERS_NEXT,
    UPDATE_ORDER,
    output,
    read_staged,
)
from shelfload.sources.parquet import read_table, read_tables


def _read_member_exports(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return list(read_tables(spark, data_dir, [MEMBERS.name, MEMBERS_NEXT]).values())


def members_full_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Atomically replace the published members with the next full export."""
    old_snapshot, new_snapshot = _read_member_exports(spark, data_dir)
    store = output(spark, target)
    store.publish_missing({MEMBERS.name: conform_to_schema(old_snapshot, MEMBERS)})
    return load_table(new_snapshot, MEMBERS, store)


def members_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members added, removed or changed between the two exports."""
    return changes.snapshot_diff(*_read_member_exports(spark, data_dir), MEMBERS)


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each member column's null rate, distinct count and formats between the two exports."""
    return changes.column_drift(*_read_member_exports(spark, data_dir))


def placeholder_members(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert a placeholder for each missing member referenced by a loan and return the members table."""
    members, loans = read_staged(spark, data_dir, MEMBERS, LOANS).values()
    store = output(spark, target)
    maintain.ensure_typed_table(
        conform_to_schema(
            members, MEMBERS, also=[F.lit(False).alias("is_placeholder")]
        ),
        MEMBERS,
        store,
    )
    maintain.insert_placeholders(loans, LOANS.key_to(MEMBERS), store)
    return store.read(MEMBERS.name)


def merge_duplicate_members(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge duplicate member records and reassign their loans to the surviving record."""
    return merge_members(
        *read_staged(spark, data_dir, MEMBERS, LOANS).values(), output(spark, target)
    )


def purge_departed_members(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Delete members missing from the next export, cascade to their loans and returns, and count the deleted rows.

    The first run reads the staged tables; subsequent runs read the tables stored in ``target``.
    """
    tables = (MEMBERS, LOANS, RETURNS)
    store = output(spark, target)
    dfs = read_staged(spark, data_dir, *tables)
    dfs |= {name: store.read(name) for name in store.loaded() if name in dfs}
    departed_keys = find_missing_keys(
        dfs[MEMBERS.name],
        read_table(spark, data_dir, MEMBERS_NEXT),
        MEMBERS.primary_key,
    )
    return maintain.delete_cascading(dfs, tables, MEMBERS, departed_keys, store)


def books_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert catalogue updates into the typed books table, keeping the latest version of each book."""
    books, updates = read_tables(spark, data_dir, [BOOKS.name, BOOK_UPDATES]).values()
    store = output(spark, target)
    maintain.ensure_typed_table(get_unambiguous_rows(books, BOOKS), BOOKS, store)
    return maintain.merge_updates(
        conform_to_schema(updates, BOOKS, also=UPDATE_ORDER), BOOKS, UPDATE_ORDER, store
    )


def book_price_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 price history for each book, handling late, duplicate and corrected updates."""
    updates = conform_to_schema(
        read_table(spark, data_dir, BOOK_UPDATES), BOOKS, also=UPDATE_ORDER
    )
    history = changes.build_scd2_history(updates, "isbn", "rental_price", *UPDATE_ORDER)
    return output(spark, target).replace("book_price_history", history)


def loans_month_reload(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    month: str = "2024-12",
) -> DataFrame:
    """Partition the typed loans by month, overwrite only the given month's partition, and return monthly counts."""
    loans = conform_to_schema(read_table(spark, data_dir, LOANS.name), LOANS)
    loans = loans.withColumn(
        "issue_month", maintain.month_partition(F.col("issued_date"))
    )
    store = output(spark, target)
    if (
        current_version := store.versions().get(LOANS.name)
    ) is None or current_version.partition_by != "issue_month":
        maintain.write_partitioned(loans, LOANS.name, "issue_month", store)
    return (
        maintain.reload_partition(loans, LOANS.name, "issue_month", month, store)
        .groupBy("issue_month")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("issued_id").alias("n_ids"),
            F.min("issued_date").alias("first_date"),
            F.max("issued_date").alias("last_date"),
        )
    )


def referential_sample(
    spark: SparkSession, data_dir: str, target: str | None = None, fraction: float = 0.1
) -> DataFrame:
    """Write a test dataset of sampled members with their loans and related rows, and return its keys."""
    sampled = publish_sample(
        read_staged(spark, data_dir), LIBRARY, MEMBERS, fraction, output(spark, target)
    )
    keys = union_all(
        sampled[table.name]
        .select(F.lit(table.name), *table.primary_key)
        .toDF("table_name", "key_value")
        for table in LIBRARY
    )
    return keys.groupBy("table_name", "key_value").agg(F.count("*").alias("n_rows"))
