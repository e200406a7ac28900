"""Sample related tables while preserving referential integrity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfload.declarations import Table, sort_by_dependency, relations
from shelfload.operators.frames import Tables, all_not_null, column, union_all
from shelfload.operators.joins import keep_matched
from shelfload.sources.namespace import Namespace, TableVersion

_HASH_BUCKETS = 1 << 30


def publish_sample(
    data: Tables,
    tables: Sequence[Table],
    root: Table,
    fraction: float,
    target: Namespace,
    seed: int = 0,
) -> dict[str, DataFrame]:
    """Sample a fraction of the root table's keys, then add their descendant rows and any referenced parent rows.

    Keys are sampled by hash, so the sample is deterministic across runs. The sampled rows are published
    unchanged and returned.
    """
    samples: dict[str, TableVersion] = {}

    def draft_sample(table: Table, df: DataFrame) -> None:
        samples[table.name] = target.draft(table.name, df)

    bucket = F.pmod(
        F.xxhash64(F.lit(seed), *map(column, root.primary_key)), F.lit(_HASH_BUCKETS)
    )
    draft_sample(
        root,
        data[root.name].where(
            all_not_null(root.primary_key) & (bucket < fraction * _HASH_BUCKETS)
        ),
    )

    for table in sort_by_dependency(tables):
        if sampled_parent_fks := [
            key for key in table.foreign_keys if key.parent.name in samples
        ]:
            df = data[table.name]
            for key in sampled_parent_fks:
                df = keep_matched(df, target.scan(samples[key.parent.name]), key.on)
            draft_sample(table, df)

    for table in reversed(sort_by_dependency(tables)):
        if table.name not in samples:
            child_key_dfs = [
                target.scan(samples[child.name]).select(
                    *[
                        column(child_col).alias(parent_col)
                        for child_col, parent_col in key.on.items()
                    ]
                )
                for child, key in relations(tables)
                if key.parent == table
            ]
            df = data[table.name]
            draft_sample(
                table,
                (
                    keep_matched(df, union_all(child_key_dfs), table.primary_key)
                    if child_key_dfs
                    else df.limit(0)
                ),
            )

    target.publish(*samples.values())
    return target.read_all(table.name for table in tables)
