"""Monitor key quality in streaming data. Results are independent of arrival order and batch boundaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfload.declarations import ForeignKey, Table
from shelfload.operators.frames import (
    Tables,
    all_not_null,
    column,
    prepend_literal_columns,
    union_all,
)
from shelfload.operators.joins import fits_broadcast, lookup
from shelfload.operators.rows import merge_counts
from shelfload.sources.buckets import AffectedBuckets
from shelfload.sources.change_log import draft_changes, format_column_list
from shelfload.sources.filesystem import literal_path
from shelfload.sources.namespace import Namespace, TableVersion
from shelfload.sources.scratch import materialize, release
from shelfload.streaming.batches import StreamTarget, running_group_counts

KEY_QUALITY = "key_quality"
PARENT_KEYS = "parent_keys"
ALERTS = "alerts"


def _normalize_key(check_index: int, columns: Sequence[str]) -> Column:
    """Encode a key as a struct with the same schema for all checks, or null if any key column is null."""
    value = F.array(*[column(name).cast("string") for name in columns])
    return F.when(
        all_not_null(columns),
        F.struct(F.lit(check_index).alias("check_no"), value.alias("value")),
    ).alias("_key")


def _flatten_key(key: Column, keys: Sequence[ForeignKey]) -> dict[str, Column]:
    """Flatten a ``_normalize_key`` struct into columns, which are cheaper to shuffle and sort. Pad shorter keys."""
    width = max(len(fk.columns) for fk in keys)
    key_parts = {
        f"_part{i}": F.coalesce(F.get(key["value"], i), F.lit("")) for i in range(width)
    }
    return key_parts | {"_check_no": key["check_no"]}


def _stream_parent_keys(
    keys: Sequence[ForeignKey], parents: Tables, tables: Namespace
) -> DataFrame:
    """Return a stream that emits all parent keys in its first batch. The keys are snapshotted on the first start."""
    key_dfs = [
        parents[key.parent.name].select(_normalize_key(i, key.parent.primary_key))
        for i, key in enumerate(keys)
    ]
    tables.publish_missing({PARENT_KEYS: union_all(key_dfs).dropna()})
    version = tables.versions()[PARENT_KEYS]
    return tables.spark.readStream.schema(version.schema).parquet(
        *map(literal_path, tables.paths(version))
    )


def count_key_violations(
    staged: DataFrame,
    table: Table,
    group_col: str,
    checks: Mapping[str, ForeignKey],
    parents: Tables,
    target: StreamTarget,
) -> StreamingQuery:
    """Maintain running key violation counts in ``key_quality``, grouped by ``group_col``.

    The counts are n_rows, n_null_key and, for each name in ``checks``, the rows whose non-null foreign key
    is missing from its static parent table. Parent keys are loaded into the state store once, as of the
    first start. After that, each batch looks up only the keys it references.
    """
    keys, key = list(checks.values()), F.col("_key")
    staged = staged.select(*map(column, dict.fromkeys([group_col, *table.key_columns])))
    exploded_key = F.explode(
        F.array_compact(
            F.array(*[_normalize_key(i, fk.columns) for i, fk in enumerate(keys)])
        )
    )
    key_events = prepend_literal_columns(
        staged.select(exploded_key.alias("_key")), by_parent=False
    ).union(
        prepend_literal_columns(
            _stream_parent_keys(keys, parents, target.namespace), by_parent=True
        )
    )
    unmatched_df = (
        running_group_counts(
            key_events, ["_key"], F.bool_or("by_parent").alias("known")
        )
        .where(~F.col("known"))
        .select(key)
    )
    key_parts = _flatten_key(key, keys)

    def write_batch(batch_df: DataFrame) -> list[TableVersion]:
        records_df = batch_df.where(key.isNull()).drop("_key")
        # Materialize the keys, or Spark estimates them to be as large as the batch and shuffles all of its rows.
        unmatched_keys = materialize(
            batch_df.where(key.isNotNull()).withColumns(key_parts).select(*key_parts)
        )
        totals = records_df.groupBy(group_col).agg(
            F.count("*").alias("n_rows"),
            F.count_if(~all_not_null(table.primary_key)).alias("n_null_key"),
        )
        key_counts = (
            records_df.select(group_col, exploded_key.alias("_key"))
            .withColumns(key_parts)
            .groupBy(group_col, *key_parts)
            .count()
        )
        # Spark may push a semi join below the aggregation, which suits a broadcast. A shuffle join must run after it,
        # where each key has at most one row per output group, so hot key detection can be skipped.
        join_type = "left_semi" if fits_broadcast(unmatched_keys) else "inner"
        violations = lookup(
            key_counts,
            unmatched_keys,
            list(key_parts),
            join_type,
            like=key_counts.limit(0),
        ).select(
            group_col,
            *[
                F.when(F.col("_check_no") == i, F.col("count")).alias(name)
                for i, name in enumerate(checks)
            ],
        )
        counts = totals.unionByName(violations, allowMissingColumns=True).fillna(
            0, ["n_rows", "n_null_key", *checks]
        )
        buckets = AffectedBuckets(target.namespace, KEY_QUALITY, counts, [group_col])
        version = buckets.draft(merge_counts(buckets.rows, counts, group_col))
        release(unmatched_keys)
        return [version]

    return target.start(
        staged.unionByName(unmatched_df, allowMissingColumns=True),
        write_batch,
        stateful=True,
    )


def _duplicate_alert_updates(batch_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the running row count and the number of not yet counted versions for each duplicate key in a batch."""
    n_rows = F.max("n_rows")
    n_batch_rows = F.count_if(F.col("is_key").isNull())
    # A key that had exactly one row before this batch has no alert yet, so count that row's version now.
    n_versions = F.count_if(~F.col("is_key") & F.col("is_new")) + (
        n_rows - n_batch_rows == 1
    ).cast("int")
    return (
        batch_df.groupBy(*key)
        .agg(n_rows.alias("n_rows"), n_versions.alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )


def alert_on_repeated_keys(
    staged: DataFrame, table: Table, target: StreamTarget
) -> StreamingQuery:
    """Maintain a row in ``alerts`` for each duplicate primary key, starting with the batch where it first repeats.

    The alert's ``kind`` is 'resend' while all rows for the key are identical, and 'conflict' otherwise.
    Each batch appends incremental updates for its own keys without reading the table.
    """
    key = table.primary_key
    keyed_df = staged.where(all_not_null(key))
    # Count each row twice: by key alone (with a null version) and by its full content.
    version = F.explode(
        F.array(
            F.lit(None),
            F.struct(*[column(name) for name in staged.columns if name not in key]),
        )
    )
    version_counts = running_group_counts(
        keyed_df.select(*key, version.alias("version")), [*key, "version"]
    )
    counts = version_counts.withColumn("is_key", F.isnull("version")).drop("version")
    alerts_query = f"""
        SELECT {format_column_list(key)}, max(n_rows) AS n_rows, sum(n_versions) AS n_versions,
               if(sum(n_versions) = 1, 'resend', 'conflict') AS kind
        FROM {{rows}} GROUP BY {format_column_list(key)}"""

    def write_batch(batch_df: DataFrame) -> list[TableVersion]:
        return [
            draft_changes(
                target.namespace,
                ALERTS,
                _duplicate_alert_updates(batch_df, key),
                alerts_query,
            )
        ]

    return target.start(
        counts.unionByName(keyed_df.select(*key), allowMissingColumns=True),
        write_batch,
        stateful=True,
    )
