"""Write tables as CSV and read them back to verify that no rows or characters were lost."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfload.concurrency import map_concurrently
from shelfload.functions.casts import cast_to_string
from shelfload.functions.csv_dialect import unquoted
from shelfload.operators.frames import Tables, column
from shelfload.operators.reconcile import ReconciliationError, require_equal_counts
from shelfload.sources.csv_folder import OWN_FORMAT, read_folder
from shelfload.sources.delivery import Delivery, is_well_formed
from shelfload.sources.filesystem import FileSystem, escape_file_name
from shelfload.sources.namespace import Namespace, TableVersion

# At a typical 10 to 30 bytes per cell, a part file stays small enough to be read back whole in a single pass.
CELLS_PER_PART = 1_000_000


class ContentFingerprint(NamedTuple):
    """A table's row count and an order-independent checksum of its rows as text."""

    n_rows: int = 0
    checksum: Decimal | None = None


def row_count_and_checksum(row_hash: Column) -> tuple[Column, Column]:
    return F.count("*").alias("n_rows"), F.sum(row_hash.cast("decimal(28,0)")).alias(
        "checksum"
    )


def text_row_hash(rows: DataFrame) -> Column:
    """Hash each row of an all-string table for use with ``row_count_and_checksum``."""
    return F.xxhash64(*[F.coalesce(column(name), F.lit("")) for name in rows.columns])


def write_csv(
    rows: DataFrame, path: str, header: Sequence[str | None] | None = None
) -> ContentFingerprint:
    """Write a new folder of CSV part files and return the fingerprint of the written rows.

    Every part includes the header, which defaults to the column names. Values are quoted only when
    needed, and nulls are written as empty fields.
    """
    names = [name or "" for name in header or rows.columns]
    aliases = [f"field_{index}" for index in range(len(names))]
    text_df = rows.select(
        *[
            F.coalesce(cast_to_string(column(field.name), field.dataType), F.lit(""))
            for field in rows.schema
        ]
    )
    observation = Observation()
    observed_df = (
        text_df.toDF(*aliases)
        .observe(observation, *row_count_and_checksum(F.xxhash64(*aliases)))
        .toDF(*names)
    )
    observed_df.write.option("maxRecordsPerFile", CELLS_PER_PART // len(names)).csv(
        path,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        # In a single-column table, an unquoted empty value would be a blank line, which is not read as a row.
        emptyValue='""' if len(names) == 1 else "",
    )
    return ContentFingerprint(**observation.get)


# Parses the written files and returns their fingerprints, keyed by file path.
ReadBackFn = Callable[[Delivery], Mapping[str, ContentFingerprint]]


def contents(delivery: Delivery) -> dict[str, ContentFingerprint]:
    row_hash = F.xxhash64(F.transform("fields", unquoted))
    totals = (
        delivery.parsed()
        .where(is_well_formed())
        .groupBy("file_path")
        .agg(*row_count_and_checksum(row_hash))
    )
    return {
        file_path: ContentFingerprint(*metrics)
        for file_path, *metrics in totals.collect()
    }


def publish_csv_folder(
    tables: Tables,
    target: Namespace,
    name: str,
    headers: Mapping[str, Sequence[str | None]] | None = None,
    read_back: ReadBackFn = contents,
) -> dict[str, int]:
    """Replace the CSV folder ``name`` with one ``<table>.csv`` per table and return the verified row counts.

    If any file's ``ContentFingerprint`` differs on read-back, this raises and the previous folder stays
    published. Callers that need to parse the files anyway can do so in the ``read_back`` callback.
    """
    version = TableVersion.fresh(name, StructType())
    [folder] = target.paths(version)
    FileSystem(target.spark, folder).make_folder(folder)

    def write_table(table: str) -> ContentFingerprint:
        return write_csv(
            tables[table],
            f"{folder}/{escape_file_name(table)}.csv",
            (headers or {}).get(table),
        )

    expected = dict(zip(tables, map_concurrently(target.spark, write_table, tables)))
    fingerprints_by_path = read_back(read_folder(target.spark, folder, OWN_FORMAT))
    actual = {
        table: fingerprints_by_path.get(f"{table}.csv", ContentFingerprint())
        for table in tables
    }
    row_counts = {table: fingerprint.n_rows for table, fingerprint in actual.items()}
    require_equal_counts(
        {table: fingerprint.n_rows for table, fingerprint in expected.items()},
        row_counts,
        "writing CSV",
    )
    if mismatched_tables := [
        table for table in tables if actual[table] != expected[table]
    ]:
        raise ReconciliationError(
            f"writing CSV changed the text of {mismatched_tables}"
        )
    target.publish(version)
    return row_counts


def csv_folder_path(target: Namespace, name: str) -> str:
    """Return the current path of a folder published by ``publish_csv_folder``."""
    return target.paths(target.versions()[name])[0]


def read_published_folder(target: Namespace, name: str) -> Delivery:
    return read_folder(target.spark, csv_folder_path(target, name), OWN_FORMAT)
