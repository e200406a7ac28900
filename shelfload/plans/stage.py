"""Stage CSV files as tables and quarantine malformed records."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfload.concurrency import map_concurrently
from shelfload.functions.csv_dialect import MALFORMED_STATUSES, WELL_FORMED
from shelfload.functions.names import file_key
from shelfload.functions.widths import recommended_width
from shelfload.operators.frames import column, create_local_df, union_all
from shelfload.operators.inference import read_inferred
from shelfload.sources.csv_sink import (
    ContentFingerprint,
    row_count_and_checksum,
    text_row_hash,
)
from shelfload.sources.delivery import (
    CsvFile,
    Delivery,
    field,
    field_values,
    is_malformed,
    is_well_formed,
)
from shelfload.sources.namespace import Namespace, TableVersion
from shelfload.sources.warehouse import Warehouse

# A file with more malformed records than this is not loaded.
ERROR_BUDGET = 50

LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"
WIDTHS_REPORT = "recommended_widths"
FILES_REPORT = "staged_files"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedFile:
    """The staging result for one file.

    ``reason`` is set only for failed files; ``content`` and ``table`` are set only for loaded files.
    """

    file: CsvFile
    status: str
    reason: str | None = None
    n_rejected: int = 0
    rejects: TableVersion | None = None
    content: ContentFingerprint = ContentFingerprint()
    max_lengths: tuple[int, ...] = ()
    table: TableVersion | None = None

    @property
    def counts(self) -> tuple[int, int, int]:
        """The number of columns, staged rows and malformed records."""
        return len(self.file.columns), self.content.n_rows, self.n_rejected


@dataclass(frozen=True)
class StagingResult:
    """The outcome of ``stage``."""

    spark: SparkSession
    files: Sequence[StagedFile]

    @property
    def loaded(self) -> list[StagedFile]:
        return [staged for staged in self.files if staged.status == LOADED]

    @property
    def failed(self) -> list[StagedFile]:
        return [staged for staged in self.files if staged.status == FAILED]

    @property
    def report_with_reasons(self) -> DataFrame:
        """One row per file, with a failure reason that distinguishes invalid files from storage errors."""
        rows = [
            (s.file.file_path, s.file.table_name, s.status, *s.counts, s.reason)
            for s in self.files
        ]
        counts_schema = "n_columns int, n_rows bigint, n_rejected bigint"
        schema = f"file_path string, table_name string, status string, {counts_schema}, reason string"
        return create_local_df(self.spark, rows, schema)

    @property
    def report(self) -> DataFrame:
        return self.report_with_reasons.drop("reason")

    @property
    def widths(self) -> DataFrame:
        """The maximum value length and recommended width for each column of the loaded files."""
        rows = [
            (s.file.table_name, *stats)
            for s in self.loaded
            for stats in zip(s.file.columns, s.max_lengths)
        ]
        lengths_df = create_local_df(
            self.spark, rows, "table_name string, column_name string, max_len int"
        )
        return lengths_df.withColumn("width", recommended_width(F.col("max_len")))


def _draft_table_and_rejects(
    file: CsvFile, raw: Namespace, errors: Namespace
) -> tuple[TableVersion, TableVersion]:
    """Write drafts of a file's staging table and rejects table, parsing the file only once.

    All records are written partitioned by parse status. Malformed records store their raw text in the first column.
    """
    first_col = F.when(is_well_formed(), field(0)).otherwise(F.col("record_text"))
    records_df = file.parsed.select(
        first_col, *map(field, range(1, len(file.columns))), "verdict"
    )
    version = raw.draft(
        file.table_name,
        records_df.toDF(*file.columns, "_verdict"),
        partition_by="_verdict",
    )
    well_formed, remaining = version.split([WELL_FORMED])
    malformed, _ = remaining.split(MALFORMED_STATUSES)

    rejects_df = (
        raw.scan(malformed)
        .select(column(file.columns[0]), "_verdict")
        .toDF("record_text", "reason")
    )
    rejects = (
        errors.draft(file.file_path, rejects_df)
        if malformed.folders
        else TableVersion(file.file_path, rejects_df.schema)
    )
    return well_formed.without_partition_column(), rejects


def _stage_file(
    file: CsvFile, warehouse: Warehouse, error_budget: int, name_is_shared: bool
) -> StagedFile:
    table, rejects = _draft_table_and_rejects(file, warehouse.raw, warehouse.errors)
    n_rejected = warehouse.errors.scan(rejects).count() if rejects.folders else 0
    if n_rejected > error_budget or name_is_shared:
        reason = (
            f"another file is also {file.table_name}"
            if name_is_shared
            else f"{n_rejected} records are malformed"
        )
        return StagedFile(file, FAILED, reason, n_rejected, rejects)
    return StagedFile(
        file,
        LOADED,
        None,
        n_rejected,
        rejects,
        max_lengths=(0,) * len(file.columns),
        table=table,
    )


def _collect_file_stats(
    files: Sequence[StagedFile], raw: Namespace
) -> list[StagedFile]:
    """Return the files with their tables' content fingerprints and maximum column lengths, computed in one query."""
    loaded_indices = [
        file_index for file_index, staged in enumerate(files) if staged.table
    ]
    length_cols = [
        f"length_{index}"
        for index in range(
            max((len(files[i].file.columns) for i in loaded_indices), default=0)
        )
    ]

    def compute_row_stats(file_index: int) -> DataFrame:
        df = raw.scan(files[file_index].table)
        lengths = [
            *(F.length(column(name)) for name in df.columns),
            *[F.lit(0)] * (len(length_cols) - len(df.columns)),
        ]
        return df.select(F.lit(file_index), text_row_hash(df), *lengths).toDF(
            "number", "hash", *length_cols
        )

    files_with_stats = list(files)
    if loaded_indices:
        grouped_by_file = union_all(
            map_concurrently(raw.spark, compute_row_stats, loaded_indices)
        ).groupBy("number")
        max_lengths_col = F.array(*[F.zeroifnull(F.max(name)) for name in length_cols])
        for file_index, lengths, *fingerprint in grouped_by_file.agg(
            max_lengths_col, *row_count_and_checksum(F.col("hash"))
        ).collect():
            max_lengths = tuple(lengths[: len(files[file_index].file.columns)])
            files_with_stats[file_index] = replace(
                files[file_index],
                content=ContentFingerprint(*fingerprint),
                max_lengths=max_lengths,
            )
    return files_with_stats


def draft_staging(
    delivery: Delivery, warehouse: Warehouse, error_budget: int = ERROR_BUDGET
) -> StagingResult:
    """Run the first phase of ``stage``: write the tables and collect their statistics without publishing."""
    files = delivery.csv_files()
    files_per_table = Counter(file.table_name for file in files if not file.is_empty)

    def try_stage_file(file: CsvFile) -> StagedFile:
        if file.is_empty:
            return StagedFile(file, FAILED if file.fault else SKIPPED, file.fault)
        try:
            return _stage_file(
                file,
                warehouse,
                error_budget,
                name_is_shared=files_per_table[file.table_name] > 1,
            )
        except PySparkException as error:
            return StagedFile(file, FAILED, str(error).partition("\n")[0])
        except Py4JJavaError as error:
            return StagedFile(
                file, FAILED, error.java_exception.toString().partition("\n")[0]
            )

    return StagingResult(
        warehouse.spark,
        _collect_file_stats(
            map_concurrently(warehouse.spark, try_stage_file, files), warehouse.raw
        ),
    )


def publish_staging(staging: StagingResult, warehouse: Warehouse) -> None:
    for staged in staging.failed:
        log.warning("%s was not loaded: %s", staged.file.file_path, staged.reason)
    warehouse.errors.publish(
        *[staged.rejects for staged in staging.files if staged.rejects]
    )
    warehouse.raw.publish(*[staged.table for staged in staging.loaded])
    reports = {WIDTHS_REPORT: staging.widths, FILES_REPORT: staging.report_with_reasons}
    warehouse.reports.publish(
        *warehouse.reports.draft_all(
            {name: df.coalesce(1) for name, df in reports.items()}
        )
    )


def stage(
    delivery: Delivery, warehouse: Warehouse, error_budget: int = ERROR_BUDGET
) -> StagingResult:
    """Create or replace an all-string table in ``raw`` for each file, using the file's name and current columns.

    Malformed records are written to a table in ``errors`` named by the file's path. Column widths and
    file statuses are written to ``reports``. Only empty files are skipped. A file fails if it cannot be
    read as UTF-8 with a header, exceeds the error budget, or maps to the same table name as another file.
    A failed file leaves its existing table unchanged and does not prevent other files from loading.
    """
    staging = draft_staging(delivery, warehouse, error_budget)
    publish_staging(staging, warehouse)
    return staging


def draft_accepted(
    delivery: Delivery, target: Namespace, name: str
) -> tuple[TableVersion, DataFrame]:
    """Parse all files once and return a draft of the well-formed rows, partitioned by file, and the rejects.

    The rejects have columns (file_key, file_path, record_id, record_text, expected_fields, reason).
    """
    # A file key is never a single word, so this partition value cannot collide with one.
    rejects_partition = "rejected"
    error_details = F.struct(
        "record_text",
        F.col("n_columns").alias("expected_fields"),
        F.col("verdict").alias("reason"),
    )
    records_df = delivery.parsed().where(is_well_formed() | is_malformed())
    classified_df = records_df.select(
        F.when(is_well_formed(), F.col("file_key"))
        .otherwise(rejects_partition)
        .alias("file_key"),
        "file_path",
        "record_id",
        field_values(),
        F.when(is_malformed(), error_details).alias("fault"),
    )
    malformed, accepted = target.draft(
        name, classified_df, partition_by="file_key"
    ).split([rejects_partition])
    source_file_key = file_key(F.col("file_path")).alias("file_key")
    rejects_df = target.scan(malformed).select(
        source_file_key, "file_path", "record_id", "fault.*"
    )
    return replace(accepted, schema=classified_df.drop("fault").schema), rejects_df


def split_rejects(
    delivery: Delivery, target: Namespace, error_budget: int = ERROR_BUDGET
) -> DataFrame:
    """Split the records of all files into two tables, each partitioned by file, and return the rejects.

    ``quarantine`` holds every malformed record unchanged. ``accepted`` holds the parsed fields of
    well-formed records from files within the error budget.
    """
    accepted, malformed_df = draft_accepted(delivery, target, "accepted")
    quarantine = target.draft(
        "quarantine", malformed_df.drop("record_id"), partition_by="file_key"
    )
    rejects_df = target.scan(quarantine)
    over_budget_keys = [
        key
        for key, count in rejects_df.groupBy("file_key").count().collect()
        if count > error_budget
    ]
    target.publish(quarantine, accepted.split(over_budget_keys)[1])
    return rejects_df.withColumn(
        "over_budget", F.col("file_key").isin(over_budget_keys)
    ).drop("file_key")


def stage_with_inferred_types(delivery: Delivery, target: Namespace) -> DataFrame:
    """Publish each file as a table named by its path, with types inferred from all values. Return the profile."""
    tables, profile_df = read_inferred(delivery.parsed_once())
    target.publish(*target.draft_all(tables))
    return profile_df
