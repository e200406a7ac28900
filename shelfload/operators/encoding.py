"""Detect invalid UTF-8 lines in delivered files before a reader can replace the malformed bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfload.operators.joins import lookup
from shelfload.sources.csv_folder import ANY_FORMAT, FolderFormat
from shelfload.sources.filesystem import FileSystem, literal_path
from shelfload.sources.namespace import Namespace
from shelfload.sources.scratch import materialize

BAD_LINES_TABLE = "bad_lines"


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _scan_splits(
    spark: SparkSession, folder: str, folder_format: FolderFormat
) -> DataFrame:
    """Scan the files once, returning one row per invalid line and one summary row for each split's valid lines."""
    fs = FileSystem(spark, folder)
    if not fs.exists(folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    root = fs.absolute(folder)
    lines_df = spark.read.text(
        literal_path(root), lineSep="\n", recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("part"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.when(~F.is_valid_utf8("value"), F.col("value").cast("binary")).alias(
            "line_bytes"
        ),
    )
    bad_line_id = F.when(F.col("line_bytes").isNotNull(), F.col("place")).alias(
        "own_place"
    )
    grouped = lines_df.groupBy("part", "split", bad_line_id, "line_bytes")
    scan_df = grouped.agg(F.min("place").alias("place"), F.count("*").alias("n"))
    depth = len([name for name in root.split("/") if name])
    rel_path = _percent_decode(
        F.regexp_replace("part", rf"\A(?:[^/]++/++){{{depth}}}|/part-[0-9][^/]*+\z", "")
    )
    return materialize(
        scan_df.withColumn(
            "file_path",
            _percent_decode(rel_path) if folder_format.escaped_names else rel_path,
        )
    )


def check_encoding(
    folder: str, errors: Namespace, folder_format: FolderFormat = ANY_FORMAT
) -> DataFrame:
    """Report each file's line count, invalid UTF-8 line count, first invalid line and whether it is accepted.

    Invalid lines are written unchanged to the ``bad_lines`` table with their file path and 1-based line
    number. Every line feed ends a line, even inside quotes. A folder's ``part-<n>`` files are treated as
    one file, in name order. Empty files and those that Spark treats as hidden are not reported.
    """
    scan_df = _scan_splits(errors.spark, folder, folder_format)
    preceding_splits = (
        Window.partitionBy("file_path")
        .orderBy("part", "split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits_df = scan_df.groupBy("file_path", "part", "split").agg(
        F.min("place").alias("first_place"), F.sum("n").alias("n")
    )
    first_line_no = F.zeroifnull(F.sum("n").over(preceding_splits)) + 1
    offsets_df = splits_df.select(
        "part", "split", (first_line_no - F.col("first_place")).alias("shift")
    )
    joined_df = lookup(
        scan_df.dropna(subset="line_bytes"), offsets_df, ["part", "split"], "inner"
    )
    line_no = (F.col("place") + F.col("shift")).alias("line_no")
    bad_lines_df = errors.replace(
        BAD_LINES_TABLE, joined_df.select("file_path", line_no, "line_bytes")
    )

    first_bad_line = F.min(
        F.when(F.col("line_no").isNotNull(), F.struct("line_no", "line_bytes"))
    )
    return (
        splits_df.select("file_path", "n")
        .unionByName(bad_lines_df, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            F.sum("n").alias("n_lines"),
            F.count("line_no").alias("n_bad_lines"),
            first_bad_line["line_no"].alias("first_bad_line"),
            F.hex(first_bad_line["line_bytes"]).alias("first_bad_hex"),
            (F.count("line_no") == 0).alias("accepted"),
        )
    )
