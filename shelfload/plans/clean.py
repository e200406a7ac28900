"""Clean a folder of raw CSV exports: profile columns, check keys, cast types and rewrite the files.

Duplicates and orphans are only reported. Well-formed rows are never dropped.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from shelfload.concurrency import run_concurrently
from shelfload.declarations import ForeignKey, Table, relations
from shelfload.functions.casts import (
    NULL_TOKENS,
    strict_datetime,
    tokens_to_null,
    try_date,
    try_parse_timestamp,
)
from shelfload.operators.frames import Tables, column, create_local_df
from shelfload.operators.inference import (
    apply_types,
    inferred_type,
    explode_typed_cells,
)
from shelfload.operators.joins import find_orphans
from shelfload.sources.csv_sink import ReadBackFn, contents, publish_csv_folder
from shelfload.sources.delivery import CsvFile, Delivery, field, is_well_formed
from shelfload.sources.namespace import Namespace
from shelfload.sources.scratch import materialize_and_count

CLEANED = "cleaned"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning options that cannot be inferred from the data. Column names match the CSV headers.

    ``text_columns`` remain strings even if they look numeric, e.g. phone numbers. If ``infer_types``
    is false, so do all columns other than date and time columns. ``relations`` are checked for orphans.
    Each entry in ``date_columns`` is a name, or a (file stem, name) pair that applies to one file only.
    ``time_layouts`` lists the formats to try, in order, for each column containing times or
    non-default date formats; it overrides ``date_columns``. ``drop_empty_columns`` omits all-null
    columns from the cleaned files.
    """

    date_columns: frozenset[str | tuple[str, str]] = frozenset()
    text_columns: frozenset[str] = frozenset()
    infer_types: bool = True
    relations: tuple[tuple[Table, ForeignKey], ...] = ()
    missing_tokens: tuple[str, ...] = NULL_TOKENS
    drop_empty_columns: bool = False
    time_layouts: Mapping[str, Sequence[str]] = MappingProxyType({})

    @classmethod
    def for_tables(cls, tables: Sequence[Table], **overrides: object) -> CleaningRules:
        """Build rules from the tables' declared date columns and foreign keys."""
        date_columns = frozenset(
            name for table in tables for name in table.columns_of_type(DateType)
        )
        return replace(
            cls(date_columns=date_columns, relations=tuple(relations(tables))),
            **overrides,
        )

    def fixed_type(self, stem: str, name: str | None) -> str | None:
        """Return the configured type of a file's column, or None if it should be inferred."""
        if name in self.time_layouts:
            return "timestamp_ntz"
        if name in self.date_columns or (stem, name) in self.date_columns:
            return "date"
        return None if self.infer_types and name not in self.text_columns else "string"

    def parsed(self, name: str | None, text: Column) -> Column:
        """Parse a date or timestamp string, returning null if no format matches."""
        return (
            try_parse_timestamp(text, self.time_layouts[name])
            if name in self.time_layouts
            else try_date(text)
        )


@dataclass(frozen=True)
class CleaningResult:
    """The result of ``clean``. All mappings except ``key_reports`` are keyed by file stem."""

    objections: Sequence[str]
    report: DataFrame
    texts: Tables
    n_rows: Mapping[str, int]
    n_malformed: Mapping[str, int]
    key_reports: Tables

    @property
    def written(self) -> bool:
        return not self.objections


@dataclass(frozen=True)
class _ColumnProfile:
    data_type: str
    n_rows: int = 0
    n_null: int = 0
    n_invalid: int = 0


_Profiles = Mapping[str, Sequence[_ColumnProfile]]


def _is_invalid(file: CsvFile, column_no: int, rules: CleaningRules) -> Column:
    """Flag unparseable ``explode_typed_cells`` values in this date or time column; null for all other cells."""
    text = F.col("text")
    is_target_column = (F.col("column_no") == column_no) & (
        F.col("file_path") == file.file_path
    )
    return F.when(
        is_target_column & text.isNotNull(),
        rules.parsed(file.header[column_no - 1], text).isNull(),
    )


def _profile_columns(
    delivery: Delivery, files: Sequence[CsvFile], rules: CleaningRules
) -> _Profiles:
    """Return column profiles by file stem, computed in a single aggregation over all files."""
    positions = [
        (file, column_no)
        for file in files
        for column_no in range(1, len(file.header) + 1)
    ]
    fixed_types = {
        (file.file_path, column_no): rules.fixed_type(
            file.stem, file.header[column_no - 1]
        )
        for file, column_no in positions
    }
    datetime_positions = [
        (file, column_no)
        for file, column_no in positions
        if fixed_types[file.file_path, column_no] in ("date", "timestamp_ntz")
    ]
    checks = [
        _is_invalid(file, column_no, rules) for file, column_no in datetime_positions
    ]
    stats_df = (
        explode_typed_cells(delivery.parsed(), rules.missing_tokens)
        .groupBy("file_path", "column_no")
        .agg(
            inferred_type() if rules.infer_types else F.lit("string"),
            F.count("*"),
            F.count_if(F.col("text").isNull()),
            F.count_if(F.coalesce(*checks, F.lit(False))),
        )
    )
    stats_by_position = {
        (file_path, column_no): stats
        for file_path, column_no, *stats in stats_df.collect()
    }

    def build_profile(position: tuple[str, int]) -> _ColumnProfile:
        inferred, *counts = stats_by_position.get(position, ["string"])
        return _ColumnProfile(fixed_types[position] or inferred, *counts)

    return {
        f.stem: [
            build_profile((f.file_path, column_no))
            for column_no in range(1, len(f.header) + 1)
        ]
        for f in files
    }


def _find_validation_errors(
    files: Sequence[CsvFile], profiles: _Profiles, rules: CleaningRules
) -> Iterator[str]:
    for file in files:
        if file.fault:
            yield f"{file.file_path} cannot be read: {file.fault}"
        for column_no, profile in enumerate(
            [] if file.is_empty else profiles[file.stem], 1
        ):
            if profile.n_invalid:
                invalid_df = explode_typed_cells(
                    file.parsed, rules.missing_tokens
                ).where(_is_invalid(file, column_no, rules))
                example = invalid_df.agg(F.min("text")).first()[0]
                location = f"{file.header[column_no - 1]} of {file.file_path}"
                yield f"{profile.n_invalid} values in {location} fit no layout, such as {example!r}"


def _orphans(
    texts: Tables, table: Table, key: ForeignKey
) -> tuple[DataFrame, int] | None:
    """Return a foreign key's orphan rows and their count, or None if a file or key column is missing."""
    child_df = texts.get(table.name)
    parent_df = texts.get(key.parent.name)
    if child_df is None or parent_df is None:
        return None
    if not (
        set(key.columns) <= set(child_df.columns)
        and set(key.parent.primary_key) <= set(parent_df.columns)
    ):
        return None
    return materialize_and_count(find_orphans(child_df, parent_df, key.on))


def _build_key_reports(
    table: Table, key: ForeignKey, n_rows: int, orphans_df: DataFrame, n_orphans: int
) -> Tables:
    """Build a foreign key's reports: matched and unmatched counts, orphan rows and orphan keys."""
    coverage = [(True, n_rows - n_orphans), (False, n_orphans)]
    log.info(
        "%d of %d rows of %s are not in %s",
        n_orphans,
        n_rows,
        table.name,
        key.parent.name,
    )
    prefix = "_".join([table.name, *key.columns])
    return {
        f"{prefix}_coverage": create_local_df(
            orphans_df.sparkSession, coverage, "matched boolean, n_rows bigint"
        ),
        f"{prefix}_orphans": orphans_df,
        f"{prefix}_orphan_keys": orphans_df.select(*map(column, key.columns)),
    }


def _publish(
    files: Sequence[CsvFile],
    profiles: _Profiles,
    rules: CleaningRules,
    target: Namespace,
    read_back: ReadBackFn,
) -> dict[str, int]:
    """Write the typed files with their original headers and return the read-back row counts."""
    typed_dfs = {}
    headers = {}
    formats = rules.time_layouts
    for file in files:
        column_profiles = profiles[file.stem]
        non_empty_indices = [
            index
            for index, profile in enumerate(column_profiles)
            if profile.n_null < profile.n_rows
        ]
        output_indices = (
            non_empty_indices
            if rules.drop_empty_columns and non_empty_indices
            else range(len(column_profiles))
        )
        column_formats = {
            safe_name: formats[name]
            for safe_name, name in zip(file.columns, file.header)
            if name in formats
        }
        types = [
            "string" if safe_name in column_formats else profile.data_type
            for safe_name, profile in zip(file.columns, column_profiles)
        ]
        df = apply_types(file.rows(), types, rules.missing_tokens)
        df = df.withColumns(
            {
                safe_name: strict_datetime(column(safe_name), column_formats[safe_name])
                for safe_name in column_formats
            }
        )
        typed_dfs[file.stem] = df.select(
            *[column(file.columns[index]) for index in output_indices]
        )
        headers[file.stem] = [file.header[index] for index in output_indices]
    return publish_csv_folder(typed_dfs, target, CLEANED, headers, read_back)


def _build_report(
    delivery: Delivery,
    files: Sequence[CsvFile],
    profiles: _Profiles,
    n_reread: Mapping[str, int],
    rules: CleaningRules,
) -> DataFrame:
    profiles_df = create_local_df(
        delivery.files.sparkSession,
        [
            (
                file.file_path,
                file.stem,
                column_no,
                name,
                profile.data_type,
                profile.n_null,
                profile.n_rows,
                n_reread.get(file.stem),
            )
            for file in files
            for column_no, (name, profile) in enumerate(
                zip(file.header, profiles[file.stem]), 1
            )
        ],
        "file_path string, table_name string, column_no int, column_name string, data_type string,"
        " n_null bigint, n_rows bigint, n_reread bigint",
    )
    first_column = tokens_to_null(field(0), rules.missing_tokens)
    distinct_counts_df = (
        delivery.parsed()
        .where(is_well_formed())
        .groupBy("file_path")
        .agg(F.count_distinct(first_column).alias("n"))
    )
    n_unique = F.when(F.col("column_no") == 1, F.zeroifnull("n")).alias("n_unique")
    return profiles_df.join(distinct_counts_df, "file_path", "left").select(
        "table_name",
        "column_no",
        "column_name",
        "data_type",
        "n_null",
        "n_rows",
        n_unique,
        "n_reread",
    )


def clean(
    delivery: Delivery,
    rules: CleaningRules,
    target: Namespace,
    read_back: ReadBackFn = contents,
) -> CleaningResult:
    """Cast the delivery's files, replace missing-value tokens with null and publish the CSV folder ``cleaned``.

    Foreign key reports are published alongside it. Nothing is written if a file is unreadable or any
    date or time is invalid. Zero-byte files and malformed records are skipped. The report has one row
    per file and column. See ``publish_csv_folder`` for ``read_back``.
    """
    delivery = delivery.parsed_once()
    all_files = delivery.csv_files()
    files = [file for file in all_files if not file.is_empty]
    texts = {
        f.stem: apply_types(f.rows(), ["string"] * len(f.header), rules.missing_tokens)
        for f in files
    }
    profiles, n_malformed, *orphan_results = run_concurrently(
        target.spark,
        partial(_profile_columns, delivery, files, rules),
        delivery.count_malformed,
        *[partial(_orphans, texts, table, key) for table, key in rules.relations],
    )
    n_rows = {
        stem: column_profiles[0].n_rows for stem, column_profiles in profiles.items()
    }
    key_reports: dict[str, DataFrame] = {}
    for (table, key), result in zip(rules.relations, orphan_results):
        key_reports |= (
            _build_key_reports(table, key, n_rows[table.name], *result)
            if result
            else {}
        )

    n_reread: Mapping[str, int] = {}
    if errors := list(_find_validation_errors(all_files, profiles, rules)):
        log.warning("Nothing was cleaned: %s", "; ".join(errors))
    else:
        n_reread, drafts = run_concurrently(
            target.spark,
            partial(_publish, files, profiles, rules, target, read_back),
            partial(target.draft_all, key_reports),
        )
        target.publish(*drafts)
        key_reports = target.read_all(key_reports)

    return CleaningResult(
        objections=errors,
        report=_build_report(delivery, files, profiles, n_reread, rules),
        texts=texts,
        n_rows=n_rows,
        n_malformed={file.stem: n_malformed.get(file.file_path, 0) for file in files},
        key_reports=key_reports,
    )
