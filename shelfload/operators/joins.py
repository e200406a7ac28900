"""Child-to-parent joins that handle skewed join keys in the child.

The parent is broadcast only if it passes a size check; otherwise both sides are shuffled. Spark's
adaptive skew handling does not apply when the parent has just been grouped by the join key, so hot
keys are salted here: their child rows are distributed across partitions according to their frequency,
and only the matching parent rows are replicated.

``on`` is a column name, a list of names, or a mapping from child to parent column names.
``like`` is an optional, cheaper DataFrame with roughly the child's key distribution, such as its source
table. It is sampled for hot keys instead of the child and never affects the result.
Multiple joins on the same table can share a ``KeySample`` by passing it as ``like``.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfload.operators.frames import (
    column,
    estimated_bytes,
    repartition_if_large,
    is_large,
    get_shuffle_partitions,
)
from shelfload.sources.scratch import materialize

JoinKeys = str | Sequence[str] | Mapping[str, str]

# Spark estimates sizes from compressed files; in-memory data is larger by roughly this factor.
DECOMPRESSION = 4
# Hot keys are split into salt buckets small enough that at least this many fit in an average partition.
PIECES_PER_TASK = 8
# Rows to sample per salt bucket when detecting hot keys.
SAMPLED_ROWS_PER_PIECE = 100
# Spark pushes these joins below a repartition of the left side, so only the right side can set the partition count.
FILTERING_JOINS = ("left_semi", "left_anti")


def _normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    if isinstance(on, Mapping):
        return dict(on)
    return {name: name for name in ([on] if isinstance(on, str) else on)}


def fits_broadcast(rows: DataFrame, growth: int = 1) -> bool:
    """Whether the rows stay under ``spark.sql.autoBroadcastJoinThreshold`` once decompressed.

    ``growth`` is how much an ``explode`` has multiplied them, which Spark's estimate leaves out.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) * DECOMPRESSION * growth <= threshold


def materialize_for_broadcast(rows: DataFrame) -> DataFrame:
    """Materialize a parent whose size Spark likely overestimates, so that a broadcast can avoid shuffling the child."""
    return rows if fits_broadcast(rows) else materialize(rows)


def join_by_key(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames with few rows per key (e.g. after aggregation), bounding partition size for large inputs."""
    join_keys = list(_normalize_join_keys(on))
    if fits_broadcast(right):
        return left.join(F.broadcast(right), join_keys, how)
    # Without a repartition, a right side already grouped by the join key would dictate the partition count.
    right = repartition_if_large(right, join_keys, beside=left)
    left = (
        left
        if how in FILTERING_JOINS
        else repartition_if_large(left, join_keys, beside=right)
    )
    return left.join(right.hint("merge"), join_keys, how)


def _draw_sample(rows: DataFrame) -> tuple[DataFrame, float]:
    """Return a sample for hot key detection and the number of sampled rows that represent one salt bucket."""
    n_buckets = PIECES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    n_rows = max(rows.count(), 1)
    n_sampled = min(n_rows, SAMPLED_ROWS_PER_PIECE * n_buckets)
    return rows.sample(n_sampled / n_rows, seed=0), max(n_sampled / n_buckets, 1)


class KeySample:
    """A sample of a table's key columns, shared across its joins and materialized on first use."""

    def __init__(self, rows: DataFrame, columns: Iterable[str]) -> None:
        self._keys = rows.select(*map(column, columns))

    @cached_property
    def drawn(self) -> tuple[DataFrame, float]:
        sample_df, bucket_size = _draw_sample(self._keys)
        return materialize(sample_df), bucket_size


SampleSource = DataFrame | KeySample


def _hot_hashes(rows: SampleSource, key_hash: Column) -> dict[int, list[int]]:
    """Return the hashes of keys that would fill much of a partition, grouped by the number of salts they need."""
    sample_df, bucket_size = (
        rows.drawn if isinstance(rows, KeySample) else _draw_sample(rows)
    )
    counts_df = sample_df.select(key_hash.alias("hash")).groupBy("hash").count()
    hot_hashes = defaultdict(list)
    for hash_value, count in counts_df.where(F.col("count") > bucket_size).collect():
        hot_hashes[4 ** math.ceil(math.log(count / bucket_size, 4))].append(hash_value)
    return hot_hashes


def collapse_hot_duplicates(
    rows: DataFrame, count: str, like: SampleSource | None = None
) -> DataFrame:
    """Deduplicate heavily repeated rows and add a ``count`` column. Other rows are not shuffled and get a count of 1."""
    columns, like = list(map(column, rows.columns)), rows if like is None else like
    row_hash = F.xxhash64(*columns)
    default_count = F.lit(1).cast("bigint")
    if not (
        hot_hashes := [
            value for hashes in _hot_hashes(like, row_hash).values() for value in hashes
        ]
    ):
        return rows.withColumn(count, default_count)
    collapsed_df = (
        rows.where(row_hash.isin(hot_hashes))
        .groupBy(*columns)
        .agg(F.count("*").alias(count))
    )
    return (
        rows.where(~row_hash.isin(hot_hashes))
        .withColumn(count, default_count)
        .union(collapsed_df)
    )


def distinct_for_join(
    rows: DataFrame,
    on: str | Sequence[str],
    beside: DataFrame,
    like: SampleSource | None = None,
) -> DataFrame:
    """Deduplicate rows. Large inputs are shuffled once, into the partitions ``join_by_key`` uses to join ``beside``."""
    if fits_broadcast(rows) or not (is_large(rows) or is_large(beside)):
        return rows.distinct()
    collapsed_df = collapse_hot_duplicates(rows, "_n_copies", like).drop("_n_copies")
    return repartition_if_large(
        collapsed_df, _normalize_join_keys(on), beside
    ).distinct()


def _add_salt(
    rows: DataFrame, n_salts: Column, key_hash: Column | None = None
) -> DataFrame:
    """Add a ``_salt`` column: position-based for hot keys, so that even duplicate rows are spread out, and 0 otherwise.

    Hot rows are first sorted by content within each partition, so salting stays deterministic when a
    retried task receives its input in a different order. The same sort clusters the remaining rows by
    ``key_hash``, which improves shuffle compression.
    """
    columns = [
        column(field.name)
        for field in rows.schema
        if "map<" not in field.dataType.simpleString()
    ]
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    salt = F.pmod(F.hash(F.monotonically_increasing_id()), n_salts)
    sorted_df = rows.withColumn(
        "_salt", F.when(n_salts > 1, row_hash).otherwise(key_hash)
    ).sortWithinPartitions("_salt")
    return sorted_df.withColumn("_salt", F.when(n_salts > 1, salt).otherwise(0))


def _salt_hot_keys(
    child: DataFrame, parent: DataFrame, keys: dict[str, str], like: SampleSource
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column to both sides, set to 0 for non-hot keys. Return the inputs unchanged if no key is hot."""
    common_schema = (
        child.select(*map(column, keys)).union(parent.select(*keys.values())).schema
    )

    def hash_key(names: Iterable[str]) -> Column:
        return F.xxhash64(
            *[
                column(name).cast(field.dataType)
                for name, field in zip(names, common_schema)
            ]
        )

    def get_salt_count(names: Iterable[str]) -> Column:
        return F.coalesce(
            *[
                F.when(hash_key(names).isin(hashes), n)
                for n, hashes in hot_hashes.items()
            ],
            F.lit(1),
        )

    if not (hot_hashes := _hot_hashes(like, hash_key(keys))):
        return child, parent
    replicated_df = parent.withColumn(
        "_parent_salt",
        F.explode(F.sequence(F.lit(0), get_salt_count(keys.values()) - 1)),
    )
    return _add_salt(child, get_salt_count(keys), hash_key(keys)), replicated_df


def lookup(
    child: DataFrame,
    parent: DataFrame,
    on: JoinKeys,
    how: str = "left",
    *,
    null_matches_null: bool = False,
    like: SampleSource | None = None,
    growth: int = 1,
) -> DataFrame:
    """Join the child to a parent with one or a few rows per key, adding the parent's non-key columns."""
    key_mapping = _normalize_join_keys(on)
    keys = {name: f"_key{index}" for index, name in enumerate(key_mapping)}
    parent = parent.withColumnsRenamed(
        {key_mapping[name]: alias for name, alias in keys.items()}
    )
    condition = [
        (
            column(name).eqNullSafe(column(alias))
            if null_matches_null
            else column(name) == column(alias)
        )
        for name, alias in keys.items()
    ]
    if fits_broadcast(parent, growth):
        return child.join(F.broadcast(parent), condition, how).drop(*keys.values())
    child, parent = _salt_hot_keys(child, parent, keys, child if like is None else like)
    if "_salt" in child.columns:
        condition.append(F.col("_salt") == F.col("_parent_salt"))
        keys["_salt"] = "_parent_salt"
    if how in FILTERING_JOINS and not null_matches_null:
        parent_keys_df = parent.select(*keys.values()).toDF(*keys)
        parent = repartition_if_large(parent_keys_df, keys, beside=child).toDF(
            *keys.values()
        )
    else:
        child = repartition_if_large(child, keys)
    return child.join(parent.hint("merge"), condition, how).drop(
        *keys.values(), "_salt", "_parent_salt"
    )


def _distinct_keys(parent: DataFrame, on: JoinKeys) -> DataFrame:
    return parent.select(*map(column, _normalize_join_keys(on).values())).distinct()


def flag_matched(
    child: DataFrame,
    parent: DataFrame,
    on: JoinKeys,
    flag_col: str,
    *,
    null_matches_null: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` to the child indicating whether its join key exists in the parent."""
    parent_keys_df = _distinct_keys(parent, on).withColumn(flag_col, F.lit(True))
    joined_df = lookup(
        child, parent_keys_df, on, null_matches_null=null_matches_null, like=like
    )
    return joined_df.withColumn(flag_col, F.col(flag_col).isNotNull())


def keep_matched(
    child: DataFrame,
    parent: DataFrame,
    on: JoinKeys,
    *,
    like: SampleSource | None = None,
) -> DataFrame:
    """Semi-join the child to the parent. Null keys never match, and rows are never duplicated."""
    return lookup(child, _distinct_keys(parent, on), on, "left_semi", like=like)


def drop_matched(
    child: DataFrame, parent: DataFrame, on: JoinKeys, *, like: DataFrame | None = None
) -> DataFrame:
    """Anti-join the child to the parent, returning the complement of ``keep_matched``."""
    return lookup(child, _distinct_keys(parent, on), on, "left_anti", like=like)


def find_missing_keys(
    rows: DataFrame,
    other_df: DataFrame,
    key: Sequence[str],
    *,
    like: SampleSource | None = None,
    other_like: SampleSource | None = None,
) -> DataFrame:
    """Return the distinct ``key`` values in ``rows`` that are absent from ``other_df``. Null keys count as missing."""
    left_keys_df, right_keys_df = (
        df.select(*map(column, key)) for df in (rows, other_df)
    )
    left = distinct_for_join(left_keys_df, key, right_keys_df, like)
    right = distinct_for_join(right_keys_df, key, left_keys_df, other_like)
    return join_by_key(left, right, key, "left_anti")


def find_orphans(child: DataFrame, parent: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the full child rows whose join key is absent from the parent, using null-safe equality."""
    return lookup(
        child, _distinct_keys(parent, on), on, "left_anti", null_matches_null=True
    )


def find_orphan_keys(child: DataFrame, parent: DataFrame, on: JoinKeys) -> DataFrame:
    """Return only the key columns of ``find_orphans``, preserving duplicates."""
    return find_orphans(
        child.select(*map(column, _normalize_join_keys(on))), parent, on
    )
