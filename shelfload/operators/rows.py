"""Operators for duplicate rows and duplicate keys.

These use aggregations, so duplicates of a hot row or key are combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfload.operators.frames import all_not_null, column
from shelfload.operators.joins import SampleSource, lookup, materialize_for_broadcast


def _non_key_columns(df: DataFrame, key: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in key]


def resolve_keys(
    df: DataFrame, key: Sequence[str], sample_source: SampleSource | None = None
) -> DataFrame:
    """Return each non-null key's smallest ``_row`` struct, row count ``_n_copies``, and whether its rows ``_conflict``.

    Keys are counted first, so full rows are sorted and compared only for the few duplicate keys.
    """
    key_cols = list(map(column, key))
    payload = F.struct(*map(column, _non_key_columns(df, key)))
    keyed_df = df.where(all_not_null(key))
    key_counts = keyed_df.groupBy(*key_cols).agg(F.count("*").alias("_n_copies"))
    duplicate_keys = materialize_for_broadcast(
        key_counts.where(F.col("_n_copies") > 1).select(*key_cols)
    )
    unique_df = lookup(keyed_df, duplicate_keys, key, "left_anti", like=sample_source)
    resolved_unique = unique_df.select(
        *key_cols, payload, F.lit(1).cast("bigint"), F.lit(False)
    )
    duplicate_groups = lookup(
        keyed_df, duplicate_keys, key, "left_semi", like=sample_source
    ).groupBy(*key_cols)
    resolved_duplicates = duplicate_groups.agg(
        F.min(payload), F.count("*"), F.min(payload) != F.max(payload)
    )
    return resolved_unique.union(resolved_duplicates).toDF(
        *key, "_row", "_n_copies", "_conflict"
    )


def deduplicate_dropping_conflicts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key, collapsing exact duplicates and dropping null keys and keys with conflicting rows."""
    return (
        resolve_keys(df, key)
        .where(~F.col("_conflict"))
        .select(*map(column, key), "_row.*")
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``_n_copies``."""
    return df.groupBy(*map(column, df.columns)).agg(F.count("*").alias("_n_copies"))


def most_complete_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the row with the fewest nulls for each non-null key, with the key's ``n_rows`` and ``n_versions``.

    Ties are broken column by column in ascending order with nulls last, so input order doesn't matter.
    """
    value_cols = _non_key_columns(df, key)
    sort_keys: list[Column] = [
        sum((column(name).isNull().cast("int") for name in value_cols), F.lit(0))
    ]
    for name in value_cols:
        sort_keys += [column(name).isNull(), column(name)]
    best_row = F.min(F.struct(*sort_keys))
    return (
        deduplicate_with_counts(df.where(all_not_null(key)))
        .groupBy(*map(column, key))
        .agg(
            best_row.alias("best"),
            F.sum("_n_copies").alias("n_rows"),
            F.count("*").alias("n_versions"),
        )
        .select(
            *map(column, key),
            *[F.col("best")[name].alias(name) for name in value_cols],
            "n_rows",
            "n_versions",
        )
    )


def latest_rows(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest full row for each non-null key, according to ``order_by``."""
    sortable_row = F.struct(
        *map(column, [*order_by, *_non_key_columns(df, [*key, *order_by])])
    )
    latest = (
        df.where(all_not_null(key))
        .groupBy(*map(column, key))
        .agg(F.max(sortable_row).alias("_row"))
    )
    return latest.select(*map(column, key), "_row.*").select(*map(column, df.columns))


def merge_counts(totals: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Sum each non-key column of ``counts`` across both DataFrames, grouped by ``key``."""
    combined = totals.select(*counts.columns).unionByName(counts)
    return combined.groupBy(key).agg(
        *[F.sum(name).alias(name) for name in _non_key_columns(counts, [key])]
    )
