"""Read and unpack CSV files archived as two Parquet tables, ``csv_files`` and ``csv_records``."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfload.functions import csv_dialect
from shelfload.functions.casts import is_full_match
from shelfload.operators.frames import estimated_bytes, create_local_df
from shelfload.operators.joins import lookup
from shelfload.sources.csv_folder import OWN_FORMAT, UNDELIMITED, read_folder
from shelfload.sources.delivery import Delivery
from shelfload.sources.filesystem import FileSystem, escape_file_name
from shelfload.sources.parquet import read_tables
from shelfload.sources.scratch import new_scratch_path

# About 12 MB of uncompressed text at Parquet's compression ratio for CSV records.
ARCHIVE_BYTES_PER_PART = 2 << 20
MAX_PARTS = 100_000


def read_archive(spark: SparkSession, data_dir: str) -> Delivery:
    return Delivery(
        *read_tables(spark, data_dir, ["csv_files", "csv_records"]).values()
    )


def _escape_folder_path(folder: str) -> str:
    return "/".join(escape_file_name(name) or "%" for name in folder.split("/"))


def _escape_file_path(file_path: str) -> str:
    return re.sub(r"%2E(?=csv\Z)", ".", _escape_folder_path(file_path))


def _is_first_row_in_partition() -> Column:
    """Flag each partition's first row. The low 33 bits of ``monotonically_increasing_id`` are the row index."""
    return F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0


def _write_parts(records_df: DataFrame, headers: dict[str, str], path: str) -> None:
    """Write all files in one job, as ordered part files under ``file_no=<n>/undelimited=<flag>`` partitions."""
    spark = records_df.sparkSession
    text = F.col("record_text")
    is_record = F.col("record_id").isNotNull()
    header_rows = [(file_no, *entry) for file_no, entry in enumerate(headers.items())]
    headers_df = create_local_df(
        spark, header_rows, "file_no int, file_path string, record_text string"
    ).coalesce(1)
    body_df = lookup(records_df, headers_df.drop("record_text"), "file_path", "inner")
    lines_df = body_df.unionByName(headers_df, allowMissingColumns=True)

    n_parts = min(estimated_bytes(records_df) // ARCHIVE_BYTES_PER_PART, MAX_PARTS)
    header = F.lit(list(headers.values()))[F.col("file_no")]
    line = (
        F.when(F.col("undelimited"), F.to_json(F.struct(text.alias("record"))))
        .when(F.col("starts_task") & is_record, F.concat(header, F.lit("\n"), text))
        .otherwise(text)
    )
    (
        lines_df.repartitionByRange(
            max(n_parts, spark.sparkContext.defaultParallelism), "file_no", "record_id"
        )
        # An unclosed quote or an unquoted newline would shift the record boundary.
        .withColumn(
            "undelimited",
            is_record & ~is_full_match(text, csv_dialect.WELL_FORMED_RECORD),
        )
        .sortWithinPartitions("file_no", "undelimited", "record_id")
        .withColumn("starts_task", _is_first_row_in_partition())
        .select("file_no", "undelimited", line.alias("value"))
        .write.partitionBy("file_no", "undelimited")
        .text(path)
    )


def unpack(archive: Delivery, target_dir: str) -> None:
    """Extract the archive into the new directory ``target_dir``, to be read back as ``OWN_FORMAT``.

    Each file becomes a directory of part files, each with the header and an ordered range of records,
    so no task has to write a whole file. A file without a valid header becomes a zero-byte file.
    """
    fs = FileSystem(archive.files.sparkSession, target_dir)
    has_valid_header = csv_dialect.header_fields(F.col("header_text")).isNotNull()
    all_headers = dict(
        sorted(
            archive.files.select(
                "file_path", F.when(has_valid_header, F.col("header_text"))
            ).collect()
        )
    )
    valid_headers = {
        file_path: header
        for file_path, header in all_headers.items()
        if header is not None
    }

    parts_dir = f"{target_dir}/_parts"
    if valid_headers:
        _write_parts(archive.records, valid_headers, parts_dir)
    for file_no, file_path in enumerate(valid_headers):
        destination = f"{target_dir}/{_escape_file_path(file_path)}"
        fs.move(f"{parts_dir}/file_no={file_no}/undelimited=false", destination)
        if fs.exists(
            undelimited_dir := f"{parts_dir}/file_no={file_no}/undelimited=true"
        ):
            fs.move(undelimited_dir, f"{destination}/{UNDELIMITED}")
    for file_path in all_headers.keys() - valid_headers.keys():
        fs.create(f"{target_dir}/{_escape_file_path(file_path)}")


def unpack_folder(archive: Delivery, folder: str) -> str:
    """Extract one archive folder to scratch storage and return its path."""
    spark = archive.files.sparkSession
    root = new_scratch_path(spark, "unpacked")
    path = f"{root}/{_escape_folder_path(folder)}"
    FileSystem(spark, root).make_folder(path)
    unpack(archive.where(F.col("file_path").startswith(f"{folder}/")), root)
    return path


def read_unpacked(archive: Delivery, folder: str) -> Delivery:
    """Extract one archive folder and read its files back, preserving the original archive paths."""
    delivery = read_folder(
        archive.files.sparkSession, unpack_folder(archive, folder), OWN_FORMAT
    )
    file_path = F.concat(F.lit(f"{folder}/"), "file_path")
    return Delivery(
        delivery.files.withColumn("file_path", file_path),
        delivery.records.withColumn("file_path", file_path),
    )
