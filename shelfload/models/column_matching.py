"""Match CSV columns to the columns of a reference table using only their values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfload.functions.text import digit_form, shape
from shelfload.operators.cells import UnpivotedTables
from shelfload.operators.frames import column, spread
from shelfload.operators.joins import lookup
from shelfload.sources.delivery import Delivery, explode_fields, is_well_formed
from shelfload.sources.scratch import materialize


def _generalize_pattern(pattern: Column) -> Column:
    """Explode a ``digit_form`` into (level, look) rows of increasingly general patterns, ending in a catch-all."""
    flags = F.concat(
        *[
            pattern.rlike(regex).cast("int").cast("string")
            for regex in (r"\p{L}{3}", "999", " ")
        ]
    )
    return F.posexplode(F.array(pattern, shape(pattern), flags, F.lit(""))).alias(
        "level", "look"
    )


def _learn_column_patterns(reference_df: DataFrame) -> DataFrame:
    """Return (level, look, matched_column): for each pattern, the column where its relative frequency is highest."""
    cells = UnpivotedTables({"known": spread(reference_df)})
    pattern_counts = (
        cells.filled_values()
        .groupBy("column_id", digit_form(F.col("cell_text")).alias("form"))
        .count()
    )
    by_pattern = pattern_counts.select(
        "column_id", "count", _generalize_pattern(F.col("form"))
    ).groupBy("column_id", "level", "look")
    non_null_counts = reference_df.agg(
        *[F.count(column(name)) for name in reference_df.columns]
    ).first()
    frequency = F.sum("count") / F.lit(list(non_null_counts))[F.col("column_id")]
    return (
        cells.named(by_pattern.agg(frequency.alias("share")))
        .groupBy("level", "look")
        .agg(
            F.max(F.struct("share", "column_name"))["column_name"].alias(
                "matched_column"
            )
        )
    )


def match_columns(reference_df: DataFrame, delivery: Delivery) -> DataFrame:
    """Return (file_path, column_no, matched_column, confidence) for each header position in the delivery.

    Each value votes for the reference column where its most specific known pattern has the highest relative
    frequency. Confidence is the winning column's share of the votes. A column with no values has no match.
    """
    position_key = ["file_path", "column_no"]
    values = explode_fields(delivery.parsed().where(is_well_formed())).dropna(
        subset=["cell_text"]
    )
    pattern_counts = values.groupBy(
        *position_key, digit_form(F.col("cell_text")).alias("form")
    ).count()
    best_match = F.max(F.struct("votes", "matched_column"))
    matches = (
        lookup(
            pattern_counts.select("*", _generalize_pattern(F.col("form"))),
            materialize(_learn_column_patterns(reference_df)),
            ["level", "look"],
            "inner",
        )
        .groupBy(*position_key, "form", "count")
        .agg(F.min_by("matched_column", "level").alias("matched_column"))
        .groupBy(*position_key, "matched_column")
        .agg(F.sum("count").alias("votes"))
        .groupBy(*position_key)
        .agg(
            best_match["matched_column"].alias("matched_column"),
            (F.max("votes") / F.sum("votes")).alias("confidence"),
        )
    )
    return delivery.positions().join(matches, position_key, "left")
