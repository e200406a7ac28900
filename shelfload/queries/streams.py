"""Run the streaming jobs by replaying the input tables in batches, restarting each job between batches.

Each run starts with empty state in its own directory. To process live data, call the jobs in
``shelfload.streaming`` with a streaming DataFrame and a persistent ``StreamTarget``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfload.functions.casts import try_date
from shelfload.lending.tables import BOOKS, EMPLOYEES, LOANS, MEMBERS, RETURNS
from shelfload.queries.inputs import BOOK_UPDATES, UPDATE_ORDER, read_staged
from shelfload.sources.csv_archive import read_archive
from shelfload.sources.parquet import read_table
from shelfload.streaming import loads, monitors
from shelfload.streaming.batches import StreamTarget
from shelfload.streaming.replay import replay


def stream_stage_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage incoming CSV records, quarantine malformed ones, and return running counts per file."""
    archive = read_archive(spark, data_dir)
    return replay([archive.records], partial(loads.stage_records, archive.files)).read(
        loads.BUDGETS
    )


def stream_load_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming loans into the typed table, deduplicating rows across batches."""
    loans_df = read_table(spark, data_dir, LOANS.name)
    return replay([loans_df], partial(loads.load_new_rows, table=LOANS)).read(
        LOANS.name
    )


def stream_match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer each return until its loan arrives, and output all returns with status 'loaded' or 'waiting'."""
    returns_df, loans_df = read_staged(spark, data_dir, RETURNS, LOANS).values()
    job = partial(
        loads.load_when_parent_arrives, table=RETURNS, key=RETURNS.key_to(LOANS)
    )
    output_tables = replay(
        [returns_df.select(*RETURNS.columns), loans_df.select(*LOANS.primary_key)], job
    )
    loaded_df = output_tables.read(RETURNS.name).withColumn("status", F.lit("loaded"))
    return loaded_df.unionByName(
        output_tables.read(loads.WAITING).withColumn("status", F.lit("waiting"))
    )


def stream_books_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of book updates into the catalogue, handling late and duplicate updates."""
    updates_df = read_table(spark, data_dir, BOOK_UPDATES)
    return replay(
        [updates_df], partial(loads.keep_latest, table=BOOKS, order_by=UPDATE_ORDER)
    ).read(BOOKS.name)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming loans with a null primary key or an unknown member, book or employee, by issue date."""
    staged_tables = read_staged(spark, data_dir, LOANS, MEMBERS, BOOKS, EMPLOYEES)
    fk_checks = {
        "n_unknown_member": LOANS.key_to(MEMBERS),
        "n_unknown_book": LOANS.key_to(BOOKS),
        "n_unknown_employee": LOANS.key_to(EMPLOYEES),
    }

    def start_monitor(loans_df: DataFrame, target: StreamTarget) -> StreamingQuery:
        dated_loans_df = loans_df.withColumn(
            "issue_day", try_date(F.col("issued_date"))
        )
        return monitors.count_key_violations(
            dated_loans_df, LOANS, "issue_day", fk_checks, staged_tables, target
        )

    return replay([staged_tables[LOANS.name]], start_monitor).read(monitors.KEY_QUALITY)


def stream_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert as soon as a duplicate return ID arrives, distinguishing exact duplicates from conflicting rows."""
    returns_df = read_table(spark, data_dir, RETURNS.name)
    return replay(
        [returns_df], partial(monitors.alert_on_repeated_keys, table=RETURNS)
    ).read(monitors.ALERTS)
