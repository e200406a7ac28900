"""Approximate statistics and sketches for tables too large to profile exactly on every delivery."""

from __future__ import annotations

import math
import posixpath
from collections.abc import Iterable, Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfload.declarations import Table, relations
from shelfload.operators.cells import UnpivotedTables
from shelfload.operators.frames import (
    Tables,
    group_by_partition_bucket,
    column,
    prepend_literal_columns,
    union_all,
)
from shelfload.operators.joins import lookup

# Sketches use 2**14 buckets, for a standard error of about 0.8 percent.
SKETCH_PRECISION = 14

# Four keys per 64-bit Bloom filter word, each setting six bits, give a false positive rate of 0.4 percent.
BLOOM_KEYS_PER_WORD = 4
BLOOM_BITS_PER_KEY = 6


def approx_distinct(tables: Tables) -> DataFrame:
    """Return each column's non-null count and HyperLogLog distinct count estimate. Only sketches are shuffled."""

    def build_column_sketch(name: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        hashed = F.when(
            column(name).isNotNull(), F.xxhash64(column(name).cast("string"))
        )
        sketch = F.hll_sketch_agg(hashed, SKETCH_PRECISION)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(hashed).alias("n"),
            sketch.alias("sketch"),
        )

    def build_table_sketches(table_name: str, df: DataFrame) -> DataFrame:
        grouped = group_by_partition_bucket(df).agg(
            F.array(*map(build_column_sketch, df.columns)).alias("columns")
        )
        return prepend_literal_columns(
            grouped.select(F.inline("columns")), table_name=table_name
        )

    n_non_null = F.zeroifnull(F.sum("n"))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        union_all(
            build_table_sketches(table_name, df) for table_name, df in tables.items()
        )
        .unionByName(UnpivotedTables(tables).columns(), allowMissingColumns=True)
        .groupBy("table_name", "column_name")
        .agg(
            n_non_null.alias("n_filled"),
            F.least(estimate, n_non_null).alias("approx_distinct"),
        )
    )


def frequent_items(df: DataFrame, value: Column, inverse_support: int) -> DataFrame:
    """Return (item, count, n_rows) for every value that occurs in at least ``1 / inverse_support`` of the rows.

    Runs in a single pass with bounded memory. Counts are never underestimated, and are overestimated
    by at most a tenth of that threshold.
    """
    n_tracked = F.lit(40 * inverse_support)
    sketches = group_by_partition_bucket(df.select(value.alias("value"))).agg(
        F.call_function("approx_top_k_accumulate", "value", n_tracked).alias("sketch"),
        F.count("*").alias("n"),
    )
    # Group by a constant so that an empty table yields no rows instead of an untyped sketch.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", n_tracked).alias("sketch"),
        F.sum("n").alias("n_rows"),
    )
    top_items = F.inline(
        F.call_function("approx_top_k_estimate", "sketch", F.lit(2 * inverse_support))
    )
    return merged.select(top_items, "n_rows").where(
        F.col("count") * inverse_support >= F.col("n_rows")
    )


def length_quantiles(
    tables: Tables, percentiles: Iterable[int] = (50, 90, 99)
) -> DataFrame:
    """Return the given ``percentiles`` of string length for each column.

    A column has few distinct lengths, so a histogram is both exact and smaller than a quantile sketch.
    """
    unpivoted = UnpivotedTables(tables)
    column_window = Window.partitionBy("column_id")
    return unpivoted.named(
        unpivoted.filled_values()
        .groupBy("column_id", F.length("cell_text").alias("length"))
        .count()
        .withColumn("n_filled", F.sum("count").over(column_window))
        .withColumn("n_up_to", F.sum("count").over(column_window.orderBy("length")))
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .where(F.col("n_up_to") * 100 >= F.col("n_filled") * F.col("pct"))
        .groupBy("column_id", "pct", "n_filled")
        .agg(F.min("length").alias("approx_len"))
    )


def hot_foreign_keys(
    data: Tables, tables: Iterable[Table], inverse_support: int = 100
) -> DataFrame:
    """Find hot keys by running ``frequent_items`` on the non-null values of each foreign key column."""

    def find_hot_values(table_name: str, column_name: str) -> DataFrame:
        values = (
            data[table_name]
            .select(column(column_name).cast("string").alias("value"))
            .dropna()
        )
        frequent = frequent_items(values, F.col("value"), inverse_support)
        renamed = frequent.select("item", "n_rows", "count").toDF(
            "key_value", "n_filled", "approx_rows"
        )
        return prepend_literal_columns(
            renamed, child_table=table_name, child_column=column_name
        )

    fk_columns = dict.fromkeys(
        (table.name, name) for table, fk in relations(tables) for name in fk.columns
    )
    return union_all(find_hot_values(*fk_column) for fk_column in fk_columns)


def _bloom_word(key: Column, n_words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_words))


def _bloom_bits(key: Column) -> Column:
    second_hash = F.xxhash64(F.lit("bits"), key)
    mask = F.lit(0).cast("bigint")
    for index in range(BLOOM_BITS_PER_KEY):
        bit_position = (
            F.shiftrightunsigned(second_hash, 6 * index).bitwiseAND(63).cast("int")
        )
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
        )
    return mask


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter of a column's values as a DataFrame (word_no, bits, n_words), using 16 bits per input row.

    The filter is distributed, so it scales with the data and never has to fit in one machine's memory.
    """
    n_words = max(1, math.ceil(df.count() / BLOOM_KEYS_PER_WORD))
    key_str = column(key).cast("string")
    return (
        df.where(key_str.isNotNull())
        .groupBy(_bloom_word(key_str, n_words).alias("word_no"))
        .agg(F.bit_or(_bloom_bits(key_str)).alias("bits"))
        .withColumn("n_words", F.lit(n_words).cast("bigint"))
    )


def find_definitely_absent_keys(
    df: DataFrame, key: str, bloom_filter: DataFrame
) -> DataFrame:
    """Count rows, as n_rows, for only the non-null keys definitely absent from a ``build_bloom_filter`` result."""
    size_row = bloom_filter.select("n_words").first()
    key_str = column(key).cast("string")
    probes = (
        df.select(column(key))
        .dropna()
        .withColumn(
            "word_no", _bloom_word(key_str, size_row.n_words if size_row else 1)
        )
    )
    unset_bits = _bloom_bits(key_str).bitwiseAND(F.bitwise_not(F.zeroifnull("bits")))
    absent = lookup(probes, bloom_filter.drop("n_words"), "word_no").where(
        unset_bits != 0
    )
    return absent.groupBy(column(key)).agg(F.count("*").alias("n_rows"))


def build_key_sketch(df: DataFrame, key: str) -> DataFrame:
    """Return a single row with a theta sketch (at most 256 KB) of a column's distinct non-null values."""
    hashed = df.where(column(key).isNotNull()).select(
        F.xxhash64(column(key).cast("string")).alias("hash")
    )
    sketches = group_by_partition_bucket(hashed).agg(
        F.theta_sketch_agg("hash", SKETCH_PRECISION).alias("sketch")
    )
    return sketches.agg(F.theta_union_agg("sketch", SKETCH_PRECISION).alias("sketch"))


def estimate_overlaps(sketches: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the union and intersection cardinality for each pair of named ``build_key_sketch`` results."""

    def estimate_pair(name_a: str, name_b: str) -> Column:
        a, b = (F.col("sketches")[name] for name in (name_a, name_b))
        union_size = F.theta_sketch_estimate(F.theta_union(a, b, SKETCH_PRECISION))
        intersection_size = F.theta_sketch_estimate(F.theta_intersection(a, b))
        return F.struct(
            F.lit(name_a).alias("table_a"),
            F.lit(name_b).alias("table_b"),
            union_size.alias("approx_union"),
            F.least(intersection_size, union_size).alias("approx_shared"),
        )

    named_sketches = union_all(
        prepend_literal_columns(sketch, name=name) for name, sketch in sketches.items()
    )
    sketch_map = named_sketches.agg(
        F.map_from_entries(F.collect_list(F.struct("name", "sketch"))).alias("sketches")
    )
    return sketch_map.select(
        F.inline(
            F.array(
                *[estimate_pair(a, b) for a, b in combinations(sorted(sketches), 2)]
            )
        )
    )


def estimate_fraction(
    parquet_df: DataFrame, condition: Column, sample_size: int = 50_000
) -> DataFrame:
    """Estimate the fraction of a Parquet table's rows that match ``condition``, as one row (n_rows, n_sampled, share).

    Rows are sampled by a hash of their relative file path and row index. Duplicates are therefore sampled
    independently, and the sample does not depend on table location, scan partitioning or task retries.
    Small tables are used in full.
    """
    n_rows = parquet_df.count()
    base_dir = posixpath.commonpath(
        [posixpath.dirname(path) for path in parquet_df.inputFiles()] or [""]
    )
    relative_path = F.regexp_replace(
        "_metadata.file_path", rf"\A(?:[^/]++/++){{{base_dir.count('/') + 1}}}", ""
    )
    bucket = F.pmod(
        F.xxhash64(relative_path, "_metadata.row_index"), F.lit(max(n_rows, 1))
    )
    return parquet_df.where(bucket < sample_size).agg(
        F.lit(n_rows).cast("bigint").alias("n_rows"),
        F.count("*").alias("n_sampled"),
        F.try_divide(F.count_if(condition), F.count("*")).alias("share"),
    )
