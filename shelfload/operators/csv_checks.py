"""Profile a delivery of CSV files before loading: column names, field widths, row previews and schema drift."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import batched
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelfload.declarations import Table
from shelfload.functions.csv_dialect import field_value
from shelfload.functions.names import column_names, file_stem, safe_name
from shelfload.functions.widths import VARCHAR_WIDTHS, recommended_width
from shelfload.operators.frames import any_of, create_local_df, union_all
from shelfload.operators.joins import lookup, materialize_for_broadcast
from shelfload.operators.ordering import nth_smallest, top_per_group
from shelfload.sources.delivery import (
    Delivery,
    explode_fields,
    get_valid_headers,
    is_malformed,
    is_well_formed,
)
from shelfload.sources.scratch import materialize

# Number of leading records sampled per file to estimate column widths.
WIDTH_SAMPLE_RECORDS = 50_000
# Per-file record limits that a preview tries in order before falling back to a full scan.
PREVIEW_STEPS = (100, 1000)
# Maximum number of ID ranges in one scan filter. Above this limit, adjacent ranges are merged.
MAX_ID_RANGES = 100


def normalize_columns(rows: DataFrame) -> DataFrame:
    """Rename a DataFrame's columns to sanitized, unique names."""
    header_df = create_local_df(
        rows.sparkSession, [(rows.columns,)], "header array<string>"
    )
    return rows.toDF(*header_df.select(column_names(F.col("header"))).first()[0])


def header_names(files_df: DataFrame) -> DataFrame:
    """Return each header field's raw name and the sanitized, unique name assigned during staging."""
    exploded_df = get_valid_headers(files_df).select(
        "file_path", "header", F.posexplode(column_names(F.col("header")))
    )
    columns_df = exploded_df.select(
        "file_path", F.col("pos") + 1, F.col("header")[F.col("pos")], "col"
    )
    return columns_df.toDF("file_path", "column_no", "raw_name", "column_name")


def header_drift(files_df: DataFrame, tables: Iterable[Table]) -> DataFrame:
    """Compare the header of each file that is named after a table with that table's columns."""
    declared_df = create_local_df(
        files_df.sparkSession,
        [(table.name, table.columns) for table in tables],
        "table_name string, declared array<string>",
    )
    headers_df = get_valid_headers(files_df).select(
        "file_path",
        safe_name(file_stem(F.col("file_path"))).alias("table_name"),
        F.transform("header", safe_name).alias("delivered"),
    )
    column_name = F.col("column_name")
    file_position = F.col("file_no")
    declared_position = F.col("declared_no")
    status = (
        F.when(file_position.isNull(), "missing")
        .when(declared_position.isNull(), "extra")
        .when(file_position != declared_position, "moved")
        .otherwise("same")
    )
    return (
        headers_df.join(declared_df, "table_name")
        .withColumn("column_name", F.explode(F.array_union("delivered", "declared")))
        .select(
            "file_path",
            column_name,
            F.nullifzero(F.array_position("delivered", column_name))
            .cast("int")
            .alias("file_no"),
            F.nullifzero(F.array_position("declared", column_name))
            .cast("int")
            .alias("declared_no"),
            F.size(F.filter("delivered", lambda x: x == column_name)).alias(
                "n_occurrences"
            ),
        )
        .withColumn("status", status)
    )


def _first_well_formed_rows(delivery: Delivery, n: int) -> DataFrame:
    well_formed_df = (
        delivery.parsed()
        .where(is_well_formed())
        .select("file_path", "record_id", "fields")
    )
    return top_per_group(
        well_formed_df, ["file_path"], ["record_id"], n, rank="row_no"
    ).drop("record_id")


def _read_leading_records(
    delivery: Delivery, n_records: int
) -> tuple[Delivery, set[str]]:
    """Return each file's first ``n_records`` records, and the paths of files that may have more.

    The records are located using only their IDs, then read with an ID range filter.
    """
    record_id = F.col("record_id")
    leading_ids_df = top_per_group(
        delivery.records.select("file_path", record_id),
        ["file_path"],
        [record_id],
        n_records,
    )
    id_ranges_df = leading_ids_df.groupBy("file_path").agg(
        F.min(record_id), F.max(record_id), F.count("*")
    )
    id_ranges = sorted(
        id_ranges_df.toDF("path", "low", "high", "n_records").collect(),
        key=attrgetter("low"),
    )
    range_batches = batched(id_ranges, len(id_ranges) // MAX_ID_RANGES + 1)
    in_range = any_of(
        record_id.between(batch[0].low, max(r.high for r in batch))
        for batch in range_batches
    )
    bounds_df = create_local_df(
        leading_ids_df.sparkSession,
        [(r.path, r.high) for r in id_ranges],
        "file_path string, bound bigint",
    )
    records_df = lookup(
        delivery.records.where(in_range), bounds_df, "file_path", "inner"
    ).where(record_id <= F.col("bound"))
    return Delivery(delivery.files, records_df.drop("bound")), {
        r.path for r in id_ranges if r.n_records == n_records
    }


def first_rows(delivery: Delivery, n: int = 5) -> DataFrame:
    """Return the cells of each file's first ``n`` well-formed records.

    For archives, only each file's leading records are parsed, unless too few of them are well-formed.
    """
    preview_dfs = []
    for n_records in (
        PREVIEW_STEPS
        if isinstance(delivery.records.schema["record_id"].dataType, IntegralType)
        else ()
    ):
        leading_records, truncated_paths = _read_leading_records(delivery, n_records)
        preview_df = materialize(_first_well_formed_rows(leading_records, n))
        completed_paths = {
            row.file_path
            for row in preview_df.where(F.col("row_no") == n)
            .select("file_path")
            .collect()
        }
        is_pending = F.col("file_path").isin(sorted(truncated_paths - completed_paths))
        preview_dfs.append(preview_df.where(~is_pending))
        if truncated_paths <= completed_paths:
            break
        delivery = delivery.where(is_pending)
    else:
        preview_dfs.append(_first_well_formed_rows(delivery, n))
    return explode_fields(union_all(preview_dfs))


def overview(delivery: Delivery, n: int = 5) -> DataFrame:
    """Return the file's row counts, first ``n`` values, maximum length and recommended width per header position."""
    position = F.coalesce("pos", F.lit(0))
    cells_df = delivery.parsed().select(
        "file_path", "verdict", "n_columns", F.posexplode_outer("fields")
    )
    stats_df = (
        cells_df.where(position < F.col("n_columns"))
        .groupBy("file_path", (position + 1).alias("column_no"))
        .agg(
            F.count_if(is_well_formed()),
            F.count_if(is_malformed()),
            F.max(F.length(field_value(F.col("col")))),
        )
        .toDF("file_path", "column_no", "n_rows", "n_malformed", "max_len")
    )
    preview_columns = [
        F.max(F.when(F.col("row_no") == i, F.col("cell_text"))).alias(f"value_{i}")
        for i in range(1, n + 1)
    ]
    preview_df = (
        first_rows(delivery, n).groupBy("file_path", "column_no").agg(*preview_columns)
    )
    report_df = (
        delivery.positions()
        .join(stats_df, ["file_path", "column_no"], "left")
        .fillna(0)
    )
    # Every record is counted at the first position, so the maximum counts are the file totals.
    file_window = Window.partitionBy("file_path")
    file_totals = {
        name: F.max(name).over(file_window) for name in ("n_rows", "n_malformed")
    }
    return (
        report_df.withColumns(file_totals)
        .join(preview_df, ["file_path", "column_no"], "left")
        .select(
            "file_path", "column_no", *file_totals, *preview_df.columns[2:], "max_len"
        )
        .withColumn("width", recommended_width(F.col("max_len")))
    )


def _aggregate_field_lengths(
    delivery: Delivery, parsed_df: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate field ``length`` at each header position. Fields of ragged records are matched by position."""
    fields_df = explode_fields(parsed_df).where(
        F.col("column_no") <= F.col("n_columns")
    )
    stats_df = (
        fields_df.withColumn("length", F.length("cell_text"))
        .groupBy("file_path", "column_no")
        .agg(*aggregates)
    )
    return delivery.positions().join(stats_df, ["file_path", "column_no"], "left")


def field_widths(delivery: Delivery) -> DataFrame:
    """Return the maximum value length and recommended width for each header position."""
    lengths_df = _aggregate_field_lengths(
        delivery, delivery.parsed(), F.max("length").alias("max_len")
    ).fillna(0)
    return lengths_df.withColumn("width", recommended_width(F.col("max_len")))


def sampled_field_widths(
    delivery: Delivery, n_records: int = WIDTH_SAMPLE_RECORDS
) -> DataFrame:
    """Estimate column widths from each file's leading records, and count values in the full file that exceed them."""
    sample_bounds_df = materialize_for_broadcast(
        nth_smallest(delivery.records, "file_path", "record_id", n_records)
    )
    in_sample = F.col("nth").isNull() | (F.col("record_id") <= F.col("nth"))
    # Count overflows for every candidate width to avoid a second pass once the width is chosen.
    overflow_counts = F.array(
        *[F.count_if(F.col("length") > width) for width in VARCHAR_WIDTHS]
    )
    stats_df = _aggregate_field_lengths(
        delivery,
        lookup(delivery.parsed(), sample_bounds_df, "file_path", like=delivery.records),
        F.max(F.when(in_sample, F.col("length"))).alias("sample_max_len"),
        F.map_from_arrays(F.lit(list(VARCHAR_WIDTHS)), overflow_counts).alias(
            "overflows"
        ),
    )
    return (
        stats_df.fillna(0)
        .withColumn("width", recommended_width(F.col("sample_max_len")))
        .withColumn("n_overflow", F.zeroifnull(F.try_element_at("overflows", "width")))
        .drop("overflows")
    )
