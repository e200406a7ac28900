"""Update published tables without a full reload: insert, upsert, overwrite a monthly partition and delete."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfload.declarations import ForeignKey, Table, sort_by_dependency
from shelfload.functions.casts import format_year_month
from shelfload.operators.conform import conform_to_schema
from shelfload.operators.frames import (
    Tables,
    all_not_null,
    column,
    prepend_literal_columns,
)
from shelfload.operators.joins import (
    drop_matched,
    join_by_key,
    find_missing_keys,
    materialize_for_broadcast,
)
from shelfload.operators.reconcile import reconcile
from shelfload.operators.rows import latest_rows
from shelfload.sources.buckets import AffectedBuckets
from shelfload.sources.namespace import LayoutError, Namespace
from shelfload.sources.scratch import materialize

UNKNOWN_MONTH = "unknown"


def ensure_typed_table(initial_df: DataFrame, table: Table, target: Namespace) -> None:
    """Ensure that the table exists with its declared column types.

    A missing table is created from ``initial_df``. A table that another job wrote as strings is cast.
    """
    target.publish_missing({table.name: initial_df})
    existing_df = target.read(table.name)
    if any(
        dict(existing_df.dtypes).get(field.name) != field.data_type.simpleString()
        for field in table.fields
    ):
        extra_columns = [
            column(name) for name in existing_df.columns if name not in table.columns
        ]
        target.replace(
            table.name, conform_to_schema(existing_df, table, also=extra_columns)
        )


def insert_placeholders(child_df: DataFrame, key: ForeignKey, target: Namespace) -> int:
    """Append a placeholder to the published parent for each unmatched child key and return the number added.

    Placeholders populate only the key and ``is_placeholder``. Existing rows are rewritten only if the
    table does not have that column yet.
    """
    parent_df = target.read(key.parent.name)
    if "is_placeholder" not in parent_df.columns:
        parent_df = target.replace(
            key.parent.name, parent_df.withColumn("is_placeholder", F.lit(False))
        )
    child_keys_df = child_df.where(all_not_null(key.columns)).select(
        *[column(name).alias(parent_column) for name, parent_column in key.on.items()]
    )
    missing_keys_df = find_missing_keys(
        child_keys_df, parent_df, key.parent.primary_key
    )
    placeholders_df = parent_df.limit(0).unionByName(
        missing_keys_df.withColumn("is_placeholder", F.lit(True)),
        allowMissingColumns=True,
    )
    draft = target.draft(key.parent.name, placeholders_df)
    if n_added := target.scan(draft).count():
        target.publish(target.appended(draft))
    return n_added


def merge_updates(
    updates_df: DataFrame, table: Table, order_by: Sequence[str], target: Namespace
) -> DataFrame:
    """Upsert the latest typed update for each key into the published table.

    Updates are deduplicated by key first, so hot keys do not skew the joins, and only the affected
    buckets are rewritten. Returns the published table with a ``merge_action`` column indicating
    whether this merge kept, inserted or updated each row.
    """
    key = table.primary_key
    columns = [column(name) for name in table.columns]
    latest_df = materialize(latest_rows(updates_df, key, order_by).select(*columns))
    changed_keys_df = latest_df.select(*map(column, key))
    buckets = AffectedBuckets(target, table.name, latest_df, key)
    unchanged_df = join_by_key(buckets.rows, changed_keys_df, key, "left_anti")
    target.publish(
        buckets.draft(latest_df.unionByName(unchanged_df, allowMissingColumns=True))
    )

    existing_keys_df = prepend_literal_columns(
        buckets.rows.select(*map(column, key)).distinct(), merge_action="updated"
    )
    actions_df = join_by_key(changed_keys_df, existing_keys_df, key, "left").fillna(
        {"merge_action": "inserted"}
    )
    return join_by_key(target.read(table.name), actions_df, key, "left").fillna(
        {"merge_action": "kept"}
    )


def month_partition(date_col: Column) -> Column:
    """Return the partition value for a date: yyyy-MM, or 'unknown' for null."""
    return F.coalesce(format_year_month(date_col), F.lit(UNKNOWN_MONTH))


def write_partitioned(
    df: DataFrame, name: str, partition_by: str, target: Namespace
) -> DataFrame:
    """Overwrite a table with ``df``, partitioned by a column.

    The rebalance hint avoids small files while still splitting oversized partitions.
    """
    return target.replace(name, df.hint("rebalance", partition_by), partition_by)


def reload_partition(
    df: DataFrame, name: str, partition_by: str, value: str, target: Namespace
) -> DataFrame:
    """Overwrite one partition with the matching rows of ``df``, even if there are none. Other files are untouched."""
    if target.versions()[name].partition_by != partition_by:
        raise LayoutError(f"{name} is not stored by {partition_by}")
    draft = target.draft(name, df.where(column(partition_by) == value), partition_by)
    _, other_partitions = target.versions()[name].split([value])
    target.publish(draft.added_to(other_partitions))
    return target.read(name)


def delete_cascading(
    source_dfs: Tables,
    tables: Sequence[Table],
    root: Table,
    delete_keys_df: DataFrame,
    target: Namespace,
) -> DataFrame:
    """Publish ``source_dfs`` after deleting the given keys from ``root`` and cascading to dependent rows.

    A child is deleted only when the last parent row with its key is deleted; existing orphans are kept.
    All affected tables are published atomically. Returns n_before, n_deleted and n_after for each.
    """
    remaining_df = drop_matched(
        source_dfs[root.name],
        materialize_for_broadcast(delete_keys_df),
        root.primary_key,
    )
    drafts = {root.name: target.draft(root.name, remaining_df)}

    def get_deleted_keys(table: Table) -> DataFrame:
        return materialize_for_broadcast(
            find_missing_keys(
                source_dfs[table.name],
                target.scan(drafts[table.name]),
                table.primary_key,
            )
        )

    for table in sort_by_dependency(tables):
        if affected_foreign_keys := [
            key for key in table.foreign_keys if key.parent.name in drafts
        ]:
            df = source_dfs[table.name]
            for key in affected_foreign_keys:
                df = drop_matched(
                    df,
                    get_deleted_keys(key.parent),
                    key.on,
                    like=source_dfs[table.name],
                )
            drafts[table.name] = target.draft(table.name, df)

    target.publish(*drafts.values())
    counts_df = reconcile(
        {name: source_dfs[name] for name in drafts}, target.read_all(drafts)
    )
    return counts_df.select(
        "table_name",
        "n_before",
        (F.col("n_before") - F.col("n_after")).alias("n_deleted"),
        "n_after",
    )
