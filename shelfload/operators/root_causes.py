"""Trace rows that cannot be loaded up their foreign keys, to the faults whose repair would release most."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfload.concurrency import map_concurrently
from shelfload.declarations import Table, generations
from shelfload.operators.conform import with_typed_keys
from shelfload.operators.constraints import is_too_long, needs_parent
from shelfload.operators.frames import (
    Tables,
    all_filled,
    column,
    labelled,
    session_of,
    union_all,
)
from shelfload.operators.joins import lookup
from shelfload.operators.ordering import with_row_number
from shelfload.operators.rows import resolve_keys
from shelfload.sources.scratch import materialize


def _fault(table: Table, key: Sequence[str], kind: str) -> Column:
    key_value = F.when(
        all_filled(key),
        F.concat_ws(",", *[column(name).cast("string") for name in key]),
    )
    return F.struct(
        F.lit(table.name).alias("table_name"),
        key_value.alias("key_value"),
        F.lit(kind).alias("fault"),
    )


def _trace(staged: DataFrame, table: Table, traced_parents: Tables) -> DataFrame:
    """Each non-null key with the ``_causes`` that keep it out, and whether they are ``_inherited`` or its own fault.

    A sound row has at most one cause for each chain of foreign keys that starts at its table.
    """
    key = table.primary_key
    own = F.when(F.col("_conflict"), _fault(table, key, "key_conflict"))
    own = own.when(is_too_long(table), _fault(table, key, "too_long"))
    rows = (
        resolve_keys(staged, key)
        .select(*map(column, key), "_row.*", "_conflict")
        .select(*map(column, table.key_columns), own.alias("_own"))
    )
    inherited = [F.array_compact(F.array("_own"))]
    for number, link in enumerate(table.foreign_keys):
        parents = traced_parents[link.parent.name]
        found = f"_causes{number}"
        parents = parents.select(
            *map(column, link.parent.primary_key), F.col("_causes").alias(found)
        )
        missing = F.array_compact(
            F.array(
                F.when(needs_parent(link), _fault(link.parent, link.columns, "missing"))
            )
        )
        rows = lookup(rows, parents, link.on, like=staged)
        inherited.append(F.coalesce(found, missing))
    is_sound = F.col("_own").isNull()
    causes = F.when(is_sound, F.array_distinct(F.concat(*inherited))).otherwise(
        F.array("_own")
    )
    return materialize(
        rows.select(
            *map(column, key), causes.alias("_causes"), is_sound.alias("_inherited")
        )
    )


def _blocked_rows(staged: Tables, tables: Sequence[Table]) -> DataFrame:
    """(blocked_table, _causes) for each sound row that cannot be loaded. Keys are compared exactly."""
    traced: dict[str, DataFrame] = {}

    def trace(table: Table) -> tuple[str, DataFrame]:
        return table.name, _trace(
            with_typed_keys(staged[table.name], table), table, traced
        )

    for generation in generations(tables):
        traced.update(map_concurrently(session_of(staged), trace, generation))
    return union_all(
        labelled(
            rows.where(F.col("_inherited") & (F.size("_causes") > 0)).select("_causes"),
            blocked_table=name,
        )
        for name, rows in traced.items()
    )


def blocking_keys(staged: Tables, tables: Sequence[Table]) -> DataFrame:
    """(table_name, key_value, fault, blocked_table, n_blocked): the sound keys further down that a fault keeps out.

    A fault is a key_conflict, a row that is too_long, or a parent that is missing. A row with several
    broken foreign keys is put down to the first. ``tables`` must include all their parents.
    """
    blocked = _blocked_rows(staged, tables).select(
        "blocked_table", F.inline(F.slice("_causes", 1, 1))
    )
    return blocked.groupBy("table_name", "key_value", "fault", "blocked_table").agg(
        F.count("*").alias("n_blocked")
    )


def repair_priorities(
    staged: Tables, tables: Sequence[Table], counts: Mapping[str, Table]
) -> DataFrame:
    """Rank the faulty and missing keys by the sound rows that repairing each alone would release.

    ``n_blocked`` has all sound rows that a key keeps out, and ``n_released`` those that no other key
    blocks too. ``counts`` names a column for the released rows of each table of interest.
    """
    released_in = F.when(F.size("_causes") == 1, F.col("blocked_table"))
    totals = (
        _blocked_rows(staged, tables)
        .select(released_in.alias("released_in"), F.inline("_causes"))
        .dropna(subset="key_value")
        .groupBy("table_name", "key_value", "fault")
        .agg(
            F.count("*").alias("n_blocked"),
            *[
                F.count_if(F.col("released_in") == table.name).alias(name)
                for name, table in counts.items()
            ],
            F.count("released_in").alias("n_released"),
        )
    )
    return with_row_number(
        totals,
        "rank_no",
        [F.desc("n_released"), F.desc("n_blocked"), "table_name", "key_value"],
    )
