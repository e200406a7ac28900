"""Maintain a table as an append-only change log, so small batches stay cheap regardless of table size.

Changes are resolved by a query over all appended rows (merge-on-read). Size-tiered compaction periodically
merges the newest folders with older ones they have outgrown, so each row is written O(log n) times.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from shelfload.operators.frames import quoted
from shelfload.sources.filesystem import FileSystem
from shelfload.sources.namespace import Namespace, TableVersion

MAX_FOLDERS = 16


def format_column_list(names: Iterable[str]) -> str:
    """Quote and join column names for a ``TableVersion`` query template, escaping braces."""
    return ", ".join(
        quoted(name).replace("{", "{{").replace("}", "}}") for name in names
    )


def latest_per_key(
    columns: Sequence[str], key: Sequence[str], order_by: Sequence[str]
) -> str:
    """Build a query that returns the latest row for each key, according to ``order_by``."""
    sort_columns = format_column_list(
        dict.fromkeys([*order_by, *[name for name in columns if name not in key]])
    )
    latest_sql = f"SELECT {format_column_list(key)}, max(struct({sort_columns})) AS _row FROM {{rows}} GROUP BY {format_column_list(key)}"
    return f"SELECT {format_column_list(columns)} FROM (SELECT {format_column_list(key)}, _row.* FROM ({latest_sql}))"


def without_flagged_keys(
    columns: Sequence[str], key: Sequence[str], delete_flag: str
) -> str:
    """Build a query that excludes all rows whose key has a tombstone (a row with ``delete_flag`` set)."""
    deleted_keys_sql = (
        f"SELECT {format_column_list(key)} FROM {{rows}} WHERE {delete_flag}"
    )
    return f"SELECT {format_column_list(columns)} FROM {{rows}} ANTI JOIN ({deleted_keys_sql}) USING ({format_column_list(key)})"


def draft_changes(
    target: Namespace, name: str, changes: DataFrame, query: str
) -> TableVersion:
    """Draft a table version with ``changes`` appended. ``query`` must accept its own output rows as input."""
    current_version = target.versions().get(name)
    new_version = replace(target.draft(name, changes), query=query).added_to(
        current_version
    )
    if (
        current_version
        and current_version.folders
        and current_version.schema.names != new_version.schema.names
    ):
        # Rewrite a batch-loaded table once to add the change log's extra columns.
        return target.draft_compacted(new_version)
    if len(new_version.folders) <= MAX_FOLDERS:
        return new_version
    sizes = list(
        map(FileSystem(target.spark, target.path).total_size, target.paths(new_version))
    )
    n_retained = next(
        (index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])),
        len(sizes) - 2,
    )
    # Only a full compaction may resolve the changes, since they can refer to any earlier row.
    compacted = target.draft_compacted(
        replace(
            new_version,
            folders=new_version.folders[n_retained:],
            query=None if n_retained else query,
        )
    )
    return replace(
        new_version, folders=new_version.folders[:n_retained] + compacted.folders
    )
