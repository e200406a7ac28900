"""Exact column profiling for arbitrary tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfload.functions.text import shape
from shelfload.functions.widths import recommended_width
from shelfload.operators.cells import UnpivotedTables, aggregate_columns
from shelfload.operators.frames import Tables
from shelfload.operators.ordering import top_per_group

# Unicode categories that can make identical-looking strings compare unequal. The ASCII space is not counted.
HIDDEN_CHAR_PATTERNS = {
    "control": r"\p{Cc}",
    "format": r"\p{Cf}",
    "space": r"\p{Z}",
    "combining": r"\p{M}",
}


def column_profile(tables: Tables) -> DataFrame:
    """Compute each column's row, null, blank and exact distinct counts, maximum length, and min and max as strings."""
    unpivoted = UnpivotedTables(tables)
    text = F.col("cell_text")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_rows")))

    metrics = (
        unpivoted.value_counts(with_nulls=True)
        .groupBy("column_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count_rows_where(text.isNull()).alias("n_null"),
            count_rows_where(F.trim(text) == "").alias("n_blank"),
            F.count(text).alias("n_distinct"),
            F.max(F.length(text)).alias("max_len"),
            F.min(text).alias("min_value"),
            F.max(text).alias("max_value"),
        )
    )
    return unpivoted.for_every_column(metrics)


def null_counts(tables: Tables) -> DataFrame:
    """Count rows and nulls per column. Much cheaper than ``column_profile``, which shuffles the distinct values."""
    n_rows = F.count("*").alias("n_rows")
    return aggregate_columns(
        tables, lambda text: [n_rows, F.count_if(text.isNull()).alias("n_null")]
    )


def text_widths(tables: Tables) -> DataFrame:
    """Return each column's maximum value length and recommended storage width."""
    lengths = aggregate_columns(
        tables, lambda text: [F.zeroifnull(F.max(F.length(text))).alias("max_len")]
    )
    return lengths.withColumn("width", recommended_width(F.col("max_len")))


def frequent_values(tables: Tables, k: int = 10) -> DataFrame:
    """Return each column's ``k`` most frequent non-null values, breaking ties in ascending string order."""
    unpivoted = UnpivotedTables(tables)
    top_values = top_per_group(
        unpivoted.value_counts(), ["column_id"], [F.desc("n_rows"), "cell_text"], k
    )
    return unpivoted.named(
        top_values.select("column_id", "rank_no", "cell_text", "n_rows")
    )


def value_patterns(tables: Tables) -> DataFrame:
    """Return each column's patterns with row count and smallest example. ``shape`` runs once per distinct value."""
    unpivoted = UnpivotedTables(tables)
    return unpivoted.named(
        unpivoted.value_counts()
        .groupBy("column_id", shape(F.col("cell_text")).alias("shape"))
        .agg(F.sum("n_rows").alias("n_rows"), F.min("cell_text").alias("example"))
    )


def hidden_characters(tables: Tables) -> DataFrame:
    """Report ``HIDDEN_CHAR_PATTERNS`` matches per column and code point, with row count and smallest example."""
    unpivoted = UnpivotedTables(tables)
    text = F.col("cell_text")
    character = F.col("character")
    hidden_chars = F.regexp_extract_all(
        text, F.lit(f"(?! )[{''.join(HIDDEN_CHAR_PATTERNS.values())}]"), 0
    )
    kind = F.coalesce(
        *[
            F.when(character.rlike(pattern), name)
            for name, pattern in HIDDEN_CHAR_PATTERNS.items()
        ]
    )
    return unpivoted.named(
        unpivoted.values()
        .where(text.rlike("[^ -~]"))
        .withColumn("character", F.explode(F.array_distinct(hidden_chars)))
        .groupBy(
            "column_id",
            F.format_string("U+%04X", F.ascii(character)).alias("code_point"),
            kind.alias("kind"),
        )
        .agg(F.count("*").alias("n_rows"), F.min(text).alias("example"))
    )


def empty_columns(tables: Tables) -> DataFrame:
    """Return each column's non-null count, whether it can be dropped as all-null, and its position after the drops.

    An empty table keeps all its columns.
    """
    n_non_null = F.col("n_rows") - F.col("n_null")
    is_dropped = (n_non_null == 0) & (F.col("n_rows") > 0)
    position = F.count_if(~is_dropped).over(
        Window.partitionBy("table_name").orderBy("column_id")
    )
    return (
        null_counts(tables)
        .join(UnpivotedTables(tables).columns(), ["table_name", "column_name"])
        .select(
            "table_name",
            "column_name",
            n_non_null.alias("n_filled"),
            is_dropped.alias("dropped"),
            F.when(~is_dropped, position.cast("int")).alias("new_column_no"),
        )
    )
