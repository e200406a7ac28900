"""Infer CSV column types from every value, in a single aggregation over all files."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfload.functions.casts import (
    NULL_TOKENS,
    PLAIN_NUMBER_PATTERN,
    is_full_match,
    strict_date,
    tokens_to_null,
)
from shelfload.operators.frames import column, prevent_inlining, create_local_df
from shelfload.sources.delivery import CsvFile, Delivery, explode_fields, is_well_formed

# One bit per type, in order of precedence. A column's type mask is the bitwise AND of its values' masks.
_TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4}
# The number of significant digits a double is guaranteed to preserve.
DOUBLE_DIGITS = 15


def _compatible_type_mask(text: Column) -> Column:
    # Cheap checks on the first character or length reject most strings before the regex runs.
    is_number = text.between("+", ":") & is_full_match(
        text, f"{PLAIN_NUMBER_PATTERN}(?:[eE][+-]?[0-9]++)?"
    )
    is_integer = (
        is_full_match(text, "[+-]?[0-9]++") & text.try_cast("bigint").isNotNull()
    )
    is_boolean = F.octet_length(text).isin(4, 5) & is_full_match(text, "(?i)true|false")
    return (
        F.when(
            is_number,
            F.when(is_integer, _TYPE_BITS["bigint"]).otherwise(0)
            + _TYPE_BITS["double"],
        )
        .when(is_boolean, _TYPE_BITS["boolean"])
        .when(text.isNotNull(), 0)
    )


def explode_typed_cells(
    parsed_df: DataFrame, missing_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Explode well-formed records into (file_path, column_no, text, fits), replacing ``missing_tokens`` with null."""
    text = prevent_inlining(tokens_to_null(F.col("cell_text"), missing_tokens))
    cells_df = explode_fields(parsed_df.where(is_well_formed())).select(
        "file_path", "column_no", text.alias("text")
    )
    return cells_df.withColumn(
        "fits", prevent_inlining(_compatible_type_mask(F.col("text")))
    )


def inferred_type() -> Column:
    """Aggregate ``explode_typed_cells`` rows to the first type compatible with all values, defaulting to string."""
    type_mask = F.bit_and("fits")
    return F.coalesce(
        *[
            F.when(type_mask.bitwiseAND(bit) != 0, name)
            for name, bit in _TYPE_BITS.items()
        ],
        F.lit("string"),
    )


def type_profile(
    delivery: Delivery, missing_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Return the ``inferred_type``, null and non-null counts, and numeric range for each header position."""
    number = F.when(
        F.col("fits").bitwiseAND(_TYPE_BITS["double"]) != 0,
        F.col("text").try_cast("double"),
    )
    is_numeric = inferred_type().isin("bigint", "double")
    stats_df = (
        explode_typed_cells(delivery.parsed(), missing_tokens)
        .groupBy("file_path", "column_no")
        .agg(
            inferred_type().alias("data_type"),
            F.count_if(F.col("text").isNull()).alias("n_null"),
            F.count("text").alias("n_filled"),
            F.when(is_numeric, F.min(number)).alias("min_number"),
            F.when(is_numeric, F.max(number)).alias("max_number"),
        )
    )
    profile_df = delivery.positions().join(stats_df, ["file_path", "column_no"], "left")
    return profile_df.fillna({"data_type": "string", "n_null": 0, "n_filled": 0})


def inference_losses(
    delivery: Delivery, missing_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """For each column inferred as numeric, count the values that would lose a plus sign, leading zeros or precision."""
    text = F.col("text")
    n_significant_digits = F.length(
        F.btrim(F.regexp_replace(text, "[eE].*|[^0-9]", ""), F.lit("0"))
    )
    has_plus = text.startswith("+")
    has_leading_zero = text.rlike(r"\A[+-]?0[0-9]")
    is_imprecise = F.when(
        (F.col("fits") > 0) & (F.length(text) > DOUBLE_DIGITS),
        n_significant_digits > DOUBLE_DIGITS,
    )
    is_double = inferred_type() == "double"
    example = F.least(
        F.min(F.when(has_plus | has_leading_zero, text)),
        F.when(is_double, F.min(F.when(is_imprecise, text))),
    )
    # Pre-aggregate by lossy value so that the full input uses a hash aggregate; min() on strings would force a sort.
    lossy_value = F.when(
        (F.col("fits") > 0) & (has_plus | has_leading_zero | is_imprecise), text
    ).alias("text")
    grouped = (
        explode_typed_cells(delivery.parsed(), missing_tokens)
        .dropna()
        .groupBy("file_path", "column_no", "fits", lossy_value)
    )

    def count_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    return (
        grouped.count()
        .groupBy("file_path", "column_no")
        .agg(
            inferred_type().isin("bigint", "double").alias("is_numeric"),
            F.sum("count").alias("n_values"),
            count_where(has_plus).alias("n_plus"),
            count_where(has_leading_zero).alias("n_leading_zero"),
            F.when(is_double, count_where(is_imprecise))
            .otherwise(0)
            .alias("n_imprecise"),
            example.alias("example"),
            example.isNotNull().alias("keep_text"),
        )
        .where("is_numeric")
        .drop("is_numeric")
    )


def apply_types(
    raw_df: DataFrame, types: Sequence[str], missing_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Replace ``missing_tokens`` with null and strictly cast each string column to its target type."""

    def cast_column(name: str, data_type: str) -> Column:
        text = tokens_to_null(column(name), missing_tokens)
        return (
            strict_date(text) if data_type == "date" else text.cast(data_type)
        ).alias(name)

    return raw_df.select(
        *[
            cast_column(name, data_type)
            for name, data_type in zip(raw_df.columns, types, strict=True)
        ]
    )


def read_inferred(
    delivery: Delivery,
    missing_tokens: Sequence[str] = NULL_TOKENS,
    keep_text: Collection[str] = (),
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Read each file that has a header using inferred types. Return the DataFrames by path and the ``type_profile``.

    Columns whose sanitized name is in ``keep_text`` remain strings regardless of their inferred type.
    """
    profile_df = type_profile(delivery, missing_tokens)
    profile_rows = profile_df.collect()
    inferred_types = {
        (row.file_path, row.column_no): row.data_type for row in profile_rows
    }

    def read_typed(file: CsvFile) -> DataFrame:
        columns = enumerate(file.columns, 1)
        types = [
            "string" if name in keep_text else inferred_types[file.file_path, column_no]
            for column_no, name in columns
        ]
        return apply_types(file.rows(), types, missing_tokens)

    tables = {
        file.file_path: read_typed(file)
        for file in delivery.csv_files()
        if not file.is_empty
    }
    return tables, create_local_df(
        profile_df.sparkSession, profile_rows, profile_df.schema.toDDL()
    )
