"""A set of CSV files, read from either a folder or a two-table archive.

Column expressions shared by all files are cached because building them dominates the cost of small files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfload.functions import csv_dialect
from shelfload.functions.names import column_names, file_key, file_stem, safe_name
from shelfload.operators.frames import prevent_inlining, spread
from shelfload.operators.joins import lookup
from shelfload.sources.scratch import materialize_and_count


@cache
def _header_column() -> Column:
    return csv_dialect.header_fields(F.col("header_text"))


@cache
def _fields_column() -> Column:
    return prevent_inlining(csv_dialect.split_fields(F.col("record_text"))).alias(
        "fields"
    )


@cache
def _verdict() -> Column:
    return csv_dialect.verdict(
        F.col("record_text"), F.col("fields"), F.col("n_columns")
    ).alias("verdict")


@cache
def _file_key_column() -> Column:
    return file_key(F.col("file_path")).alias("file_key")


@cache
def _file_metadata_columns() -> tuple[Column, ...]:
    stem = file_stem(F.col("file_path"))
    return (
        stem.alias("stem"),
        safe_name(stem).alias("table_name"),
        column_names(F.col("header")).alias("columns"),
    )


@cache
def is_well_formed() -> Column:
    return F.col("verdict") == csv_dialect.WELL_FORMED


@cache
def is_malformed() -> Column:
    return F.col("verdict").isin(*csv_dialect.MALFORMED_STATUSES)


@cache
def field(index: int) -> Column:
    """Return the value at a zero-based index of a parsed record, or null if the index is out of range."""
    return csv_dialect.field_value(F.get("fields", index))


@cache
def field_values() -> Column:
    """Return all values of a parsed record as the array column ``values``."""
    return F.transform("fields", csv_dialect.field_value).alias("values")


def fields_to_columns(parsed_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Map fields to named columns by position. Missing fields become null and extra fields are ignored."""
    return parsed_df.select(*map(field, range(len(names)))).toDF(*names)


def explode_fields(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed records into one row per field, with a one-based ``column_no`` and the value as ``cell_text``."""
    exploded_df = parsed_df.select("*", F.posexplode("fields")).drop("fields")
    cell_columns = {
        "column_no": F.col("pos") + 1,
        "cell_text": csv_dialect.field_value(F.col("col")),
    }
    return exploded_df.withColumns(cell_columns).drop("pos", "col")


def with_header(files: DataFrame) -> DataFrame:
    """Add the array column ``header`` to (file_path, header_text) rows. It is null if there is no valid header."""
    return files.withColumn("header", _header_column())


def get_valid_headers(files: DataFrame) -> DataFrame:
    """Return (file_path, header) for each file with a valid header."""
    return with_header(files).select("file_path", "header").where("header IS NOT NULL")


def _parse_records(records: DataFrame) -> DataFrame:
    return records.select("*", _fields_column()).select("*", _verdict())


@dataclass(frozen=True)
class Delivery:
    """The headers and raw records of a set of CSV files.

    ``files`` has columns (file_path, header_text) and ``records`` has (record_id, file_path, record_text).
    record_id can be any sort key that preserves record order within a file. ``faults`` maps file_path
    to the reason a non-empty file has no header_text.
    """

    files: DataFrame
    records: DataFrame
    faults: Mapping[str, str] = MappingProxyType({})
    _stored: DataFrame | None = None
    _n_malformed: int | None = None

    def where(self, condition: Column) -> Delivery:
        """Filter the delivery by a condition on ``file_path``."""
        return Delivery(
            self.files.where(condition), self.records.where(condition), self.faults
        )

    def spread(self) -> Delivery:
        """Apply ``frames.spread`` to the records."""
        return Delivery(self.files, spread(self.records), self.faults)

    def positions(self) -> DataFrame:
        """Return (file_path, column_no) for each header field."""
        column_no = F.explode(F.sequence(F.lit(1), F.size("header")))
        return get_valid_headers(self.files).select(
            "file_path", column_no.alias("column_no")
        )

    def parsed(self) -> DataFrame:
        """Parse the records of all files with a valid header, adding file_key, n_columns, fields and verdict."""
        if self._stored is not None:
            return self._stored
        layouts = get_valid_headers(self.files).select(
            "file_path", _file_key_column(), F.size("header").alias("n_columns")
        )
        return _parse_records(lookup(self.records, layouts, "file_path", "inner"))

    def parsed_once(self) -> Delivery:
        """Return a copy with the parsed records materialized and partitioned by file, for multi-pass jobs.

        The materialized records omit record_id and record_text.
        """
        parsed_df = self.parsed().drop("record_id", "record_text")
        materialized_df, n_malformed = materialize_and_count(
            parsed_df, is_malformed(), partition_by="file_key"
        )
        return replace(self, _stored=materialized_df, _n_malformed=n_malformed)

    def count_malformed(self) -> dict[str, int]:
        """Count malformed records per affected file. Skips the scan if ``parsed_once`` found none."""
        if self._n_malformed == 0:
            return {}
        return dict(
            self.parsed().where(is_malformed()).groupBy("file_path").count().collect()
        )

    def parsed_file(self, file: CsvFile) -> DataFrame:
        """Return the parsed records of a single file, avoiding the join in ``parsed``."""
        if self._stored is not None:
            return self._stored.where(F.col("file_key") == file.file_key)
        records = self.records.where(F.col("file_path") == file.file_path)
        return _parse_records(records.withColumn("n_columns", F.lit(len(file.header))))

    def csv_files(self) -> list[CsvFile]:
        """List the files sorted by path, for jobs that build one table per file. Collects headers to the driver."""
        rows = (
            with_header(self.files)
            .select(
                "file_path", _file_key_column(), "header", *_file_metadata_columns()
            )
            .collect()
        )
        return [
            CsvFile(
                self,
                f.file_path,
                f.file_key,
                f.stem,
                f.table_name,
                tuple(f.header or ()),
                tuple(f.columns or ()),
            )
            for f in sorted(rows, key=lambda row: row.file_path)
        ]


@dataclass(frozen=True)
class CsvFile:
    """A file in a delivery. ``header`` holds the raw column names and ``columns`` the sanitized, unique ones."""

    delivery: Delivery
    file_path: str
    file_key: str
    stem: str
    table_name: str
    header: tuple[str | None, ...]
    columns: tuple[str, ...]

    @property
    def is_empty(self) -> bool:
        """Whether the file has no valid header. Such a file is treated as zero-byte unless it has a ``fault``."""
        return not self.header

    @property
    def fault(self) -> str | None:
        """The reason the file is unreadable despite containing data, if any."""
        return self.delivery.faults.get(self.file_path)

    @cached_property
    def parsed(self) -> DataFrame:
        """All records in the file, with their ``fields`` and ``verdict``."""
        return self.delivery.parsed_file(self)

    def rows(self) -> DataFrame:
        """Return the well-formed records as an all-string table with sanitized column names."""
        return fields_to_columns(self.parsed.where(is_well_formed()), self.columns)
