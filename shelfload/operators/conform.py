"""Conform staged string data to a declared table schema, and report on the casts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from shelfload.declarations import Field, Table
from shelfload.functions.casts import (
    DATE_FORMATS,
    blank_to_null,
    is_cast_failure,
    try_convert,
    try_date,
)
from shelfload.operators.frames import (
    Tables,
    column,
    prepend_literal_columns,
    union_all,
)
from shelfload.operators.rows import deduplicate_dropping_conflicts


class MissingColumnsError(ValueError):
    """Raised when the input is missing columns that its table declares."""


def missing_columns(column_names: Sequence[str], table: Table) -> list[str]:
    return [name for name in table.columns if name not in column_names]


def cast_field(field: Field) -> Column:
    return try_convert(column(field.name), field.data_type)


def conform_to_schema(
    staged: DataFrame, table: Table, also: Sequence[str | Column] = ()
) -> DataFrame:
    """Select the declared columns by name, cast them leniently, and append the columns in ``also``.

    Values that fail to cast become null and their rows are kept. All other columns are dropped.
    """
    if missing := missing_columns(staged.columns, table):
        raise MissingColumnsError(f"{table.name} needs the columns {missing}")
    return staged.select(
        *[cast_field(field).alias(field.name) for field in table.fields], *also
    )


def _key_fields_to_cast(table: Table) -> dict[str, Field]:
    return {
        f"_staged_{field.name}": field
        for field in table.converted_fields
        if field.name in table.key_columns
    }


def with_typed_keys(staged: DataFrame, table: Table) -> DataFrame:
    """Cast the key columns so they compare as they will once loaded, e.g. 2024-1-5 equals 2024-01-05.

    The original strings are saved in backup columns for ``restore_staged_keys``.
    """
    for backup_column, field in _key_fields_to_cast(table).items():
        staged = staged.withColumn(backup_column, column(field.name)).withColumn(
            field.name, cast_field(field)
        )
    return staged


def restore_staged_keys(df: DataFrame, table: Table) -> DataFrame:
    for backup_column, field in _key_fields_to_cast(table).items():
        df = df.withColumn(field.name, column(backup_column)).drop(backup_column)
    return df


def get_unambiguous_rows(staged: DataFrame, table: Table) -> DataFrame:
    """Return one typed row per primary key, excluding keys with conflicting rows."""
    deduplicated_df = deduplicate_dropping_conflicts(
        with_typed_keys(staged, table), table.primary_key
    )
    return conform_to_schema(restore_staged_keys(deduplicated_df, table), table)


def count_cast_failures(table: Table) -> Column:
    """Count the non-blank values in a staged row that cast to null."""
    failure_flags = [
        is_cast_failure(column(field.name), cast_field(field))
        for field in table.converted_fields
    ]
    return sum((flag.cast("int") for flag in failure_flags), F.lit(0))


def cast_losses(staged: Tables, tables: Iterable[Table]) -> DataFrame:
    """Return each distinct raw value that fails to cast and would load as null, with its row count."""

    def find_cast_failures(table: Table, field: Field) -> DataFrame:
        failed_df = staged[table.name].where(
            is_cast_failure(column(field.name), cast_field(field))
        )
        raw_values_df = failed_df.select(column(field.name).alias("raw_value"))
        return prepend_literal_columns(
            raw_values_df, table_name=table.name, column_name=field.name
        )

    failures_df = union_all(
        find_cast_failures(table, field)
        for table in tables
        for field in table.converted_fields
    )
    return failures_df.groupBy("table_name", "column_name", "raw_value").agg(
        F.count("*").alias("n_rows")
    )


def check_date_column(staged: DataFrame, column_name: str) -> DataFrame:
    """Return a one-row summary of whether a string column would pass a strict date cast, with failure details."""
    raw_value = F.col("text")
    parsed_date = F.col("day")

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    value_counts_df = (
        staged.groupBy(column(column_name).alias("text"))
        .count()
        .withColumn("day", try_date(raw_value))
    )
    return value_counts_df.agg(
        count_rows_where(blank_to_null(raw_value).isNull()).alias("n_missing"),
        count_rows_where(parsed_date.isNotNull()).alias("n_valid"),
        count_rows_where(is_cast_failure(raw_value, parsed_date)).alias("n_invalid"),
        F.min(F.when(is_cast_failure(raw_value, parsed_date), raw_value)).alias(
            "first_invalid"
        ),
        F.min(parsed_date).alias("min_date"),
        F.max(parsed_date).alias("max_date"),
    ).withColumn("accepted", F.col("n_invalid") == 0)


def detect_date_formats(staged: Tables, tables: Iterable[Table]) -> DataFrame:
    """Return each distinct raw value of the date columns with the first format that parses it to a valid date.

    ``ambiguous`` flags values such as 3/4/2020, which parse to different dates as M/d/yyyy and d/M/yyyy.
    """
    raw_values_df = union_all(
        prepend_literal_columns(
            staged[table.name].select(column(name).alias("raw_value")),
            table_name=table.name,
        )
        for table in tables
        for name in table.columns_of_type(DateType)
    )
    dates_by_format = {fmt: try_date(F.col("raw_value"), [fmt]) for fmt in DATE_FORMATS}
    return (
        raw_values_df.where(F.col("raw_value").isNotNull())
        .groupBy("table_name", "raw_value")
        .agg(F.count("*").alias("n_rows"))
        .select(
            "table_name",
            "raw_value",
            F.coalesce(
                *[
                    F.when(date.isNotNull(), fmt)
                    for fmt, date in dates_by_format.items()
                ]
            ).alias("layout"),
            F.coalesce(*dates_by_format.values()).alias("parsed_date"),
            F.coalesce(
                dates_by_format["M/d/yyyy"] != dates_by_format["d/M/yyyy"], F.lit(False)
            ).alias("ambiguous"),
            "n_rows",
        )
    )
