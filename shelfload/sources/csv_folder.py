"""Discover the CSV files in a folder and split them into records in parallel, regardless of file size.

``name.csv`` may be a single file or a Spark-style folder of part files, each starting with the header.
Moderately sized parts are read whole and split into records by a single task. Larger parts are read
line by line across input splits, and only blocks containing multiline values are reassembled. Both
paths produce the same records, and both fail on invalid UTF-8 bytes instead of replacing them.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfload.concurrency import map_concurrently
from shelfload.functions import csv_dialect
from shelfload.operators.frames import (
    prevent_inlining,
    prepend_literal_columns,
    create_local_df,
)
from shelfload.operators.joins import join_by_key
from shelfload.sources.delivery import Delivery
from shelfload.sources.filesystem import FileEntry, FileSystem, literal_path
from shelfload.sources.scratch import materialize

WHOLE_PART_BYTES = 32 << 20
LINES_PER_BLOCK = 1 << 13

# Subfolder of a table folder that stores, as JSON Lines, records that cannot be delimited in plain text.
UNDELIMITED = "_undelimited"

# A block holds either text starting at a record boundary or a single record.
_BLOCK = (
    "file_path string, header string, crlf boolean, part string, split bigint, block bigint,"
    " text string, starts_part boolean, record string"
)
_HEADER = re.compile(rf"{csv_dialect.WELL_FORMED_RECORD}\r?(?=\n)".encode())
_UNFINISHED_HEADER = re.compile(csv_dialect.PARTIAL_RECORD.encode())


@dataclass(frozen=True)
class FolderFormat:
    """Format options for a CSV folder.

    With ``detect_crlf``, a file whose header ends in a carriage return is read with CRLF line endings.
    ``escaped_names`` indicates that file names are percent-encoded.
    """

    detect_crlf: bool = True
    escaped_names: bool = False


ANY_FORMAT = FolderFormat()
# The format of every folder that this package writes.
OWN_FORMAT = FolderFormat(detect_crlf=False, escaped_names=True)


def _is_hidden(entry: FileEntry) -> bool:
    return entry.name.startswith(("_", "."))


class _UnreadableError(ValueError):
    """Raised when a file contains data but no record can be read from it."""


def _list_parts(fs: FileSystem, table: FileEntry) -> Iterator[FileEntry]:
    """Recursively list a table's non-empty part files."""
    if table.is_folder:
        for entry in fs.entries(table.path):
            if not _is_hidden(entry):
                yield from _list_parts(fs, entry)
    elif table.size:
        yield table


def _read_first_record(fs: FileSystem, part: FileEntry) -> str | None:
    """Read a part's header of any length, keeping any carriage return. Return None if the part has only a BOM."""
    bytes_read, state = 0, b""
    for chunk in chain(fs.read_chunks(part.path), [b"\n"]):
        buffer = state + chunk if bytes_read else chunk.removeprefix(BOM_UTF8)
        bytes_read += len(chunk)
        if not buffer:
            return None
        if match := _HEADER.match(buffer):
            try:
                if header := fs.read_bytes(
                    part.path, bytes_read - len(buffer) + match.end()
                ).decode("utf-8-sig"):
                    return header
            except UnicodeDecodeError:
                raise _UnreadableError("its header is not UTF-8") from None
            raise _UnreadableError("its first line is blank")
        if not (partial_match := _UNFINISHED_HEADER.fullmatch(buffer)):
            break
        # The only state needed across chunks is whether the last field is quoted and whether its quote is closed.
        field = partial_match[1]
        is_closed = field.startswith(b'"') and field.count(b'"') % 2 == 0
        state = field[:1] + field[field.rfind(b'"') :] if is_closed else field[:1]
    raise _UnreadableError("the quoting of its header is broken")


def _read_header(fs: FileSystem, table: FileEntry) -> str | None:
    """Return the header that every part of a table must start with, or None if the table has no data."""
    header = next(
        filter(None, (_read_first_record(fs, part) for part in _list_parts(fs, table))),
        None,
    )
    if header and not table.is_folder and _is_hidden(table):
        raise _UnreadableError(
            "Spark does not read files whose names start with _ or a dot"
        )
    return header


@cache
def _whole_part_as_block() -> tuple[Column, ...]:
    return (
        F.col("_metadata.file_path").alias("part"),
        F.lit(0).cast("bigint").alias("split"),
        F.lit(0).cast("bigint").alias("block"),
        csv_dialect.strip_byte_order_mark(F.col("value")).alias("text"),
        F.lit(True).alias("starts_part"),
    )


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Summarize each block's quote state so that record boundaries can be resolved across blocks.

    ``closes`` indicates whether the first line that terminates an open record closes it validly (null if
    there is no such line), and ``after_stop`` is the next line number. ``open_from_outside`` and
    ``open_from_inside`` indicate whether the block ends in an open record, for each starting state.
    """
    roles = F.col("roles")
    first_line = F.col("first_line")
    numbered_role = F.struct(
        "line_no", csv_dialect.classify_line(F.col("text")).alias("role")
    )
    ordered_roles = F.array_join(
        F.sort_array(F.collect_list(numbered_role))["role"], ""
    )
    n_continuation_lines = csv_dialect.count_continuation_lines(roles)
    has_terminator = n_continuation_lines < F.length(roles)
    return (
        lines.groupBy("part", "home")
        .agg(F.min("line_no").alias("first_line"), ordered_roles.alias("roles"))
        .select("part", "home", first_line, prevent_inlining(roles).alias("roles"))
        .select(
            "part",
            "home",
            first_line,
            (roles != F.lower(roles)).alias("opens_quote"),
            F.when(
                has_terminator,
                F.substr(roles, n_continuation_lines + 1, F.lit(1)).isin("e", "E"),
            ).alias("closes"),
            F.when(has_terminator, first_line + n_continuation_lines + 1).alias(
                "after_stop"
            ),
            csv_dialect.ends_in_open_record(roles, starts_inside=False).alias(
                "open_from_outside"
            ),
            csv_dialect.ends_in_open_record(roles, starts_inside=True).alias(
                "open_from_inside"
            ),
        )
    )


def _find_special_blocks(lines: DataFrame) -> DataFrame:
    """Return (part, home, start, before) for blocks that start a part or may contain a multiline record.

    ``start`` is the first line in the block that starts a record, if any, and ``before`` is the nearest
    preceding block with such a line. Each block sets, propagates or toggles whether the next one begins
    inside a record, so the state at a boundary is the last state set with all later toggles applied.
    """
    preceding = (
        Window.partitionBy("part")
        .orderBy("home")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    following = (
        Window.partitionBy("part")
        .orderBy(F.desc("home"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    from_outside, from_inside = (
        F.col("closed_later") & F.col(f"open_from_{side}")
        for side in ("outside", "inside")
    )
    flipped = F.col("flipped")
    last_set_state = F.last(
        F.when(from_outside == from_inside, from_outside != flipped), True
    ).over(preceding)
    return (
        _summarize_blocks(lines)
        .withColumn(
            "closed_later", F.last("closes", True).over(following).eqNullSafe(True)
        )
        .withColumn(
            "flipped", F.count_if(from_outside & ~from_inside).over(preceding) % 2 == 1
        )
        .withColumn("begins_inside", last_set_state.eqNullSafe(True) != flipped)
        .withColumn(
            "start",
            F.when(F.col("begins_inside"), F.col("after_stop")).otherwise(
                F.col("first_line")
            ),
        )
        .withColumn(
            "before",
            F.max(F.when(F.col("start").isNotNull(), F.col("home"))).over(preceding),
        )
        .where(F.col("before").isNull() | F.col("begins_inside") | F.col("opens_quote"))
        .select("part", "home", "start", "before")
    )


def _lines_as_records(lines: DataFrame) -> DataFrame:
    return lines.select(
        "part", "split", F.col("line_no").alias("block"), F.col("text").alias("record")
    )


def _assemble_blocks(lines: DataFrame) -> DataFrame:
    """Concatenate the numbered lines of each special block into text that starts at a record boundary.

    If a block begins mid-record, the continuation lines move to the block where the record started, so
    each text is bounded by one block plus one record. In all other blocks, each line is already a record.
    """
    line_no = F.col("line_no")
    previous_block = F.col("before")
    lines = lines.withColumn(
        "home", F.struct("split", (line_no - line_no % LINES_PER_BLOCK).alias("block"))
    )
    special_blocks = materialize(_find_special_blocks(lines))
    belongs_to_block = previous_block.isNull() | (line_no >= F.col("start"))
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line_no", "text")))
    return (
        join_by_key(lines, special_blocks, ["part", "home"])
        .groupBy(
            "part",
            F.when(belongs_to_block, F.col("home"))
            .otherwise(previous_block)
            .alias("owner"),
        )
        .agg(
            F.concat(F.array_join(sorted_lines["text"], "\n"), F.lit("\n")).alias(
                "text"
            ),
            F.bool_or(previous_block.isNull()).alias("starts_part"),
        )
        .select("part", "owner.*", "text", "starts_part")
        .unionByName(
            _lines_as_records(
                join_by_key(lines, special_blocks, ["part", "home"], "left_anti")
            ),
            True,
        )
    )


def _large_parts_as_blocks(spark: SparkSession, path: str, header: str) -> DataFrame:
    raw_lines = spark.read.text(
        literal_path(path), lineSep="\n", recursiveFileLookup=True
    )
    lines = raw_lines.where(f"_metadata.file_size > {WHOLE_PART_BYTES}").select(
        F.col("_metadata.file_path").alias("part"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("text"),
    )
    # The line reader has already stripped any byte order mark.
    is_header = F.col("text") == header
    first_split_line_no = F.when(F.col("split") == 0, F.col("line_no"))
    is_header_first = F.min(F.when(is_header, first_split_line_no)).eqNullSafe(
        F.min(first_split_line_no)
    )
    is_plain = (
        is_header_first
        & (F.count_if(is_header) == 1)
        & ~F.bool_or(csv_dialect.has_unclosed_quote(F.col("text")))
    )
    if (
        lines.groupBy("part")
        .agg(is_plain.alias("plain"))
        .where(~F.col("plain"))
        .isEmpty()
    ):
        return _lines_as_records(lines.where(~is_header))
    # Line numbers depend on how the scan is partitioned, so materialize them before reuse.
    return _assemble_blocks(materialize(lines))


def _read_blocks(
    spark: SparkSession, table: FileEntry
) -> tuple[str | None, list[DataFrame], str | None]:
    """Read a file or folder of parts and return (header, blocks, error).

    The blocks have a subset of the ``_BLOCK`` columns. The error is set only if the table is unreadable.
    """
    fs = FileSystem(spark, table.path)
    try:
        if (header := _read_header(fs, table)) is None:
            return None, [], None
    except _UnreadableError as error:
        return None, [], str(error)

    whole_files = spark.read.text(
        literal_path(table.path), wholetext=True, recursiveFileLookup=True
    )
    blocks = [
        whole_files.where(f"_metadata.file_size <= {WHOLE_PART_BYTES}").select(
            *_whole_part_as_block()
        )
    ]
    if fs.total_size(table.path) > WHOLE_PART_BYTES:
        blocks.append(_large_parts_as_blocks(spark, table.path, header))
    if table.is_folder and fs.exists(undelimited_path := f"{table.path}/{UNDELIMITED}"):
        # A tilde sorts after every part path, so these records come last.
        undelimited_df = spark.read.schema("record string").json(
            literal_path(undelimited_path), mode="FAILFAST"
        )
        blocks.append(prepend_literal_columns(undelimited_df, part="~"))
    return header, blocks, None


@cache
def _record_columns() -> tuple[Column, Column, tuple[Column, ...]]:
    """Return the generator that explodes blocks into records, the filter that drops headers, and the output columns."""
    text = F.col("record_text")
    encoding_error = F.raise_error(
        F.concat_ws(" ", F.lit("there are bytes that are not UTF-8 in"), "part")
    )
    records = (
        F.when(~F.is_valid_utf8(F.coalesce("record", "text")), encoding_error)
        .when(F.col("record").isNull(), csv_dialect.split_records(F.col("text")))
        .otherwise(F.array("record"))
    )
    header_error = F.raise_error(
        F.concat_ws(
            " ", F.lit("the parts differ in their header:"), "file_path", "part"
        )
    )
    is_header = F.col("starts_part") & (F.col("index") == 0)
    is_data = F.when(
        is_header, F.when(text == F.col("header"), False).otherwise(header_error)
    ).otherwise(True)
    stripped_text = F.when(
        F.col("crlf") & text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    record_id = F.struct("part", "split", "block", "index")
    output_columns = (
        record_id.alias("record_id"),
        F.col("file_path"),
        stripped_text.alias("record_text"),
    )
    return F.posexplode(records).alias("index", "record_text"), is_data, output_columns


def read_folder(
    spark: SparkSession, folder: str, folder_format: FolderFormat = ANY_FORMAT
) -> Delivery:
    """Read every ``*.csv`` directly under the folder, using its name as file_path. Subfolders are not searched."""
    fs = FileSystem(spark, folder)
    if not fs.exists(folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    tables = [
        entry
        for entry in fs.entries(fs.absolute(folder))
        if entry.name.endswith(".csv")
    ]
    headers = []
    errors = {}
    blocks = create_local_df(spark, [], _BLOCK)
    for table, (header, block_dfs, error) in zip(
        tables, map_concurrently(spark, partial(_read_blocks, spark), tables)
    ):
        name = unquote(table.name) if folder_format.escaped_names else table.name
        if error:
            errors[name] = error
        is_crlf = (
            folder_format.detect_crlf and header is not None and header.endswith("\r")
        )
        headers.append((name, header[:-1] if is_crlf else header))
        for block_df in block_dfs:
            block_df = prepend_literal_columns(
                block_df, file_path=name, header=header, crlf=is_crlf
            )
            blocks = blocks.unionByName(block_df, allowMissingColumns=True)

    generator, is_data, output_columns = _record_columns()
    records = blocks.select("*", generator).where(is_data).select(*output_columns)
    return Delivery(
        create_local_df(spark, headers, "file_path string, header_text string"),
        records,
        errors,
    )
