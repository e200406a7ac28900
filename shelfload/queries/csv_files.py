"""Jobs for the data directory's CSV archive: a database dump in export/ and manually created files in inbox/."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfload.lending.tables import LIBRARY, LOANS, MEMBERS, RETURNS
from shelfload.operators import csv_checks, inference
from shelfload.operators.conform import conform_to_schema, missing_columns
from shelfload.operators.frames import empty_table
from shelfload.plans.clean import CleaningRules, clean
from shelfload.plans.end_to_end import load_folder
from shelfload.plans.stage import split_rejects, stage, stage_with_inferred_types
from shelfload.queries.inputs import output
from shelfload.sources.csv_archive import read_archive, read_unpacked, unpack_folder
from shelfload.sources.csv_folder import OWN_FORMAT
from shelfload.sources.csv_sink import publish_csv_folder, read_published_folder
from shelfload.sources.delivery import Delivery, fields_to_columns, is_well_formed
from shelfload.sources.parquet import read_table
from shelfload.sources.warehouse import Warehouse

EXPORT, INBOX = "export", "inbox"

EXPORT_RULES = CleaningRules.for_tables(
    LIBRARY,
    text_columns=frozenset({"contact_no"}),
    relations=((RETURNS, RETURNS.key_to(LOANS)),),
)

log = logging.getLogger(__name__)


def _inbox_file(spark: SparkSession, data_dir: str, name: str) -> Delivery:
    return read_unpacked(
        read_archive(spark, data_dir).where(F.col("file_path") == f"{INBOX}/{name}"),
        INBOX,
    )


def clean_folder(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean the files in export/ and report each column's type, null count, row count and read-back row count."""
    return clean(
        read_unpacked(read_archive(spark, data_dir), EXPORT),
        EXPORT_RULES,
        output(spark, target),
    ).report


def stage_folder(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage each file in inbox/ as an all-string table and report its status: loaded, failed or skipped."""
    warehouse = Warehouse(spark, output(spark, target).path)
    return stage(read_unpacked(read_archive(spark, data_dir), INBOX), warehouse).report


def folder_to_final(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean, stage and load export/ into the six typed tables, and return their control totals."""
    folder = unpack_folder(read_archive(spark, data_dir), EXPORT)
    return load_folder(
        folder, LIBRARY, Warehouse(spark, output(spark, target).path), OWN_FORMAT
    )


def csv_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read inbox/members.csv from storage as plain text, with its three note columns."""
    records_df = (
        _inbox_file(spark, data_dir, "members.csv").parsed().where(is_well_formed())
    )
    return fields_to_columns(records_df, [*MEMBERS.columns, "note", "note_1", "note_2"])


def conform_loan_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the inbox loans file to the loans schema by column name. Return no rows if a column is missing."""
    files = _inbox_file(spark, data_dir, "Issued Status.csv").csv_files()
    if missing := missing_columns(files[0].columns if files else [], LOANS):
        log.warning("The loans file was refused: it lacks %s", missing)
        return empty_table(spark, LOANS.schema)
    return conform_to_schema(files[0].rows(), LOANS)


def csv_sink_roundtrip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the members table as CSV, verify that no rows or characters were lost, and return the rows read back."""
    exports = output(spark, target)
    publish_csv_folder(
        {MEMBERS.name: read_table(spark, data_dir, MEMBERS.name)}, exports, "csv"
    )
    [file] = read_published_folder(exports, "csv").csv_files()
    return file.rows()


def csv_type_inference(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Infer each CSV column's type from all its values, and write each file as a typed table."""
    return stage_with_inferred_types(
        read_archive(spark, data_dir).spread(), output(spark, target)
    )


def csv_reject_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine and return all malformed records, flagging those whose file exceeds the error budget."""
    return split_rejects(read_archive(spark, data_dir).spread(), output(spark, target))


def csv_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sanitized, unique column name for each header field."""
    return csv_checks.header_names(read_table(spark, data_dir, "csv_files"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and reordered columns for files in export/ and inbox/ that are named after a table."""
    is_delivered_csv = F.col("file_path").rlike(rf"\A({EXPORT}|{INBOX})/[^/]*\.csv\z")
    return csv_checks.header_drift(
        read_table(spark, data_dir, "csv_files").where(is_delivered_csv), LIBRARY
    )


def column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum value length and a padded storage width for each CSV column."""
    return csv_checks.field_widths(read_archive(spark, data_dir))


def sampled_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate column widths from each file's first 50,000 records and count the values that exceed them."""
    return csv_checks.sampled_field_widths(read_archive(spark, data_dir))


def preview_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell values of each file's first five rows."""
    return csv_checks.first_rows(read_archive(spark, data_dir))


def inspect_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the inbox/ files as read from storage: record counts, first values and widths per column."""
    return csv_checks.overview(read_unpacked(read_archive(spark, data_dir), INBOX))


def inference_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV columns that look numeric, flagging those that should stay strings because a cast would be lossy."""
    return inference.inference_losses(read_archive(spark, data_dir).spread())
