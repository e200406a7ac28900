"""Count key values across multiple tables in a single aggregation.

Child and parent keys are matched in the same aggregation, so key-only checks need no join or
broadcast, and hot keys are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelfload.declarations import Table, relations
from shelfload.operators.frames import (
    Tables,
    all_not_null,
    column,
    create_local_df,
    union_all,
)


@dataclass(frozen=True)
class KeyCounts:
    """Counts per check and distinct key, stored in ``rows`` as (check_no, complete, *parts, *counts).

    A key is ``complete`` if none of its columns is null. Keys with fewer columns than ``parts`` are
    padded with nulls. ``labels`` maps each output label column to its values, indexed by check_no.
    """

    rows: DataFrame
    parts: Sequence[str]
    labels: Mapping[str, Sequence[str]]

    @property
    def key_text(self) -> Column:
        """The key as a comma-separated string, or null if any part is null."""
        return F.when(
            F.col("complete"),
            F.concat_ws(",", *[F.col(part).cast("string") for part in self.parts]),
        )

    def label(self, *names: str) -> list[Column]:
        """Return the named label columns for any DataFrame with a ``check_no`` column."""
        return [
            F.lit(list(self.labels[name]))[F.col("check_no")].alias(name)
            for name in names
        ]

    def totals(self, *agg_exprs: Column) -> DataFrame:
        """Return the labels and aggregates of every check, with zeros for checks that have no rows."""
        label_rows = [
            (check_no, *names)
            for check_no, names in enumerate(zip(*self.labels.values()))
        ]
        schema = ", ".join(
            ["check_no int", *[f"{name} string" for name in self.labels]]
        )
        totals_df = self.rows.groupBy("check_no").agg(*agg_exprs)
        checks_df = create_local_df(totals_df.sparkSession, label_rows, schema)
        return checks_df.join(totals_df, "check_no", "left").drop("check_no").fillna(0)


def _count_keys(
    checks: Sequence[Sequence[DataFrame]],
    count_cols: Sequence[str],
    **labels: Sequence[str],
) -> KeyCounts:
    """Count the key values of all checks. Each check has one DataFrame of key columns per name in ``count_cols``."""
    if not checks:
        raise ValueError("the tables declare no such key")
    schemas = [keys_df.schema for check in checks for keys_df in check]
    parts = [f"part_{index}" for index in range(max(map(len, schemas)))]
    all_integral = all(
        isinstance(field.dataType, IntegralType)
        for schema in schemas
        for field in schema
    )

    def normalize_keys(check_no: int, side: int, keys_df: DataFrame) -> DataFrame:
        padded_cols = [
            *map(column, keys_df.columns),
            *[F.lit(None)] * (len(parts) - len(keys_df.columns)),
        ]
        values = [
            value.cast("bigint" if all_integral else "string") for value in padded_cols
        ]
        tagged_df = keys_df.select(
            F.lit(check_no), F.lit(side), all_not_null(keys_df.columns), *values
        )
        return tagged_df.toDF("check_no", "side", "complete", *parts)

    counts_df = (
        union_all(
            normalize_keys(check_no, side, df)
            for check_no, check in enumerate(checks)
            for side, df in enumerate(check)
        )
        .groupBy("check_no", "complete", *parts)
        .agg(
            *[
                F.count_if(F.col("side") == side).alias(name)
                for side, name in enumerate(count_cols)
            ]
        )
    )
    return KeyCounts(counts_df, parts, labels)


def _keys(data: Tables, table: Table, key_cols: Sequence[str]) -> DataFrame:
    return data[table.name].select(*map(column, key_cols))


def count_primary_keys(data: Tables, tables: Sequence[Table]) -> KeyCounts:
    """Count the rows (``n_rows``) for each primary key value."""
    return _count_keys(
        [[_keys(data, table, table.primary_key)] for table in tables],
        ["n_rows"],
        table_name=[table.name for table in tables],
        key_column=[",".join(table.primary_key) for table in tables],
    )


def count_foreign_keys(data: Tables, tables: Sequence[Table]) -> KeyCounts:
    """Count child rows (``n_rows``) and parent rows (``n_parent_rows``) per value on either side of a foreign key."""
    foreign_keys = relations(tables)
    return _count_keys(
        [
            [
                _keys(data, child, key.columns),
                _keys(data, key.parent, key.parent.primary_key),
            ]
            for child, key in foreign_keys
        ],
        ["n_rows", "n_parent_rows"],
        child_table=[child.name for child, _ in foreign_keys],
        child_column=[",".join(key.columns) for _, key in foreign_keys],
        parent_table=[key.parent.name for _, key in foreign_keys],
    )
