"""Find types, keys, foreign keys and dependencies in the data itself."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations_with_replacement, permutations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfload.concurrency import map_concurrently
from shelfload.declarations import Table, relations
from shelfload.functions.casts import try_date, try_decimal
from shelfload.operators.cells import Cells
from shelfload.operators.frames import (
    Tables,
    any_of,
    labelled,
    local_table,
    session_of,
    union_all,
)
from shelfload.operators.value_blocks import Measure, ValueBlocks

PAIR = ["table_name", "first", "second"]


def column_types(tables: Tables, min_percent: int = 90) -> DataFrame:
    """The type to declare for each staged column, and the non-blank values that loading it so would lose.

    Unlike inference, which one odd value decides, this asks only that ``min_percent`` of them convert.
    """
    cells = Cells(tables)
    text = F.col("cell_text")
    n_values = F.count("*")
    n_converted = {
        "date": F.count(try_date(text)),
        "decimal(10,2)": F.count(try_decimal(text)),
    }
    fitting = {
        name: F.when(count * 100 >= n_values * min_percent, count)
        for name, count in n_converted.items()
    }
    measures = (
        cells.values()
        .where(F.trim(text) != "")
        .groupBy("column_id")
        .agg(
            F.coalesce(
                *[F.when(count.isNotNull(), name) for name, count in fitting.items()]
            ).alias("data_type"),
            n_values.alias("n_values"),
            (n_values - F.coalesce(*fitting.values())).alias("n_lost"),
        )
    )
    return cells.for_every_column(measures).fillna({"data_type": "string"})


def _measured(tables: Tables, measure: Measure) -> DataFrame:
    """What ``measure`` finds in the blocks of all tables, added up by pair of columns and values.

    A value or pair of values that several blocks report is one of ``n_distinct``.
    """

    def of_table(name: str) -> DataFrame:
        return labelled(
            ValueBlocks.suiting(tables[name]).measured(tables[name], measure),
            table_name=name,
        )

    n_distinct = F.when(F.col("a").isNull(), F.sum("n_distinct")).otherwise(
        F.max("n_distinct")
    )
    found = union_all(
        map_concurrently(
            session_of(tables),
            of_table,
            [name for name in tables if tables[name].columns],
        )
    )
    return found.groupBy("a", "b", *PAIR).agg(
        F.sum("n_rows").alias("n_rows"), n_distinct.alias("n_distinct")
    )


def _in_either_order() -> Column:
    return F.array_sort(F.array("first", "second")).alias("pair")


def candidate_keys(tables: Tables, near_percent: int = 99) -> DataFrame:
    """How well each column and pair of columns tells a table's distinct rows apart."""

    def as_texts(rows: pa.Table) -> pa.ChunkedArray:
        """Each value follows its length, so only equal rows give equal texts."""
        texts = [values.cast(pa.string()) for values in rows.columns]
        pieces = [
            piece
            for text in texts
            for piece in (pc.binary_length(text).cast(pa.string()), text)
        ]
        return pc.binary_join_element_wise(*pieces, ":", null_handling="replace")

    def measure(
        block: pa.Table, position: int, is_whole: bool
    ) -> Iterator[tuple[int, int | None, pa.Table]]:
        if position == 0:
            rows = block.group_by(block.column_names, use_threads=False).aggregate([])
            if is_whole:
                yield 0, None, pa.table({"n_distinct": [len(rows)]})
            else:
                yield 0, None, pa.table(
                    {"a": as_texts(rows), "n_distinct": pa.repeat(1, len(rows))}
                )
        for other in range(position, block.num_columns):
            pairs = pa.table({"a": block[position], "b": block[other]}).drop_null()
            distinct = pairs.group_by(["a", "b"], use_threads=False).aggregate([])
            if is_whole:
                yield position, other, pa.table({"n_distinct": [len(distinct)]})
            else:
                yield position, other, distinct.append_column(
                    "n_distinct", pa.repeat(1, len(distinct))
                )

    counts = (
        _measured(tables, measure)
        .groupBy("table_name", _in_either_order())
        .agg(F.sum("n_distinct").alias("n_unique"))
    )
    verdict = (
        F.when(F.col("n_unique") == F.col("n_rows"), "key")
        .when(F.col("n_unique") * 100 >= F.col("n_rows") * near_percent, "near_key")
        .otherwise("none")
    )
    pairs = [
        (table, a, b)
        for table, rows in tables.items()
        for a, b in combinations_with_replacement(rows.columns, 2)
    ]
    listed = local_table(
        session_of(tables), pairs, "table_name string, first string, second string"
    ).select(
        "table_name",
        _in_either_order(),
        F.col("first").alias("column_a"),
        F.nullif("second", "first").alias("column_b"),
    )
    # The count of whole rows is the one that belongs to no listed pair.
    n_rows = F.max(F.when(F.col("column_a").isNull(), F.col("n_unique"))).over(
        Window.partitionBy("table_name")
    )
    return (
        listed.join(counts, ["table_name", "pair"], "full")
        .select(
            "table_name", "column_a", "column_b", n_rows.alias("n_rows"), "n_unique"
        )
        .where(F.col("column_a").isNotNull())
        .fillna(0)
        .withColumn("verdict", verdict)
    )


def dependencies(tables: Tables) -> DataFrame:
    """For each ordered pair of columns, the fewest rows to remove for the first to determine the second.

    Each value of the first keeps one row, and the further rows of its commonest pair. So only the value pairs
    that repeat have to meet by value. They are counted once and then serve both directions.
    """

    def measure(
        block: pa.Table, position: int, is_whole: bool
    ) -> Iterator[tuple[int, int, pa.Table]]:
        for other in set(range(block.num_columns)) - {position}:
            pairs = pa.table({"a": block[position], "b": block[other]}).drop_null()
            values = pairs["a"].unique()
            if is_whole:
                yield position, other, pa.table(
                    {"n_rows": [len(pairs)], "n_distinct": [len(values)]}
                )
            else:
                yield position, other, pa.table({"n_rows": [len(pairs)]})
                yield position, other, pa.table(
                    {"a": values, "n_distinct": pa.repeat(1, len(values))}
                )
            if other > position:
                counted = pairs.group_by(["a", "b"], use_threads=False).aggregate(
                    [([], "count_all")]
                )
                counted = counted.rename_columns({"count_all": "n_rows"})
                yield position, other, (
                    counted.filter(pc.greater(counted["n_rows"], 1))
                    if is_whole
                    else counted
                )

    is_pair = F.col("b").isNotNull()
    forward = F.struct("first", "second", F.col("a").alias("value"))
    backward = F.struct(
        F.col("second").alias("first"),
        F.col("first").alias("second"),
        F.col("b").alias("value"),
    )
    n_kept = F.zeroifnull("n_distinct") + F.zeroifnull("n_further")
    counts = (
        _measured(tables, measure)
        .where(~is_pair | (F.col("n_rows") > 1))
        .select(
            "table_name",
            F.inline(
                F.when(is_pair, F.array(forward, backward)).otherwise(F.array(forward))
            ),
            F.when(~is_pair, F.col("n_rows")).alias("n_rows"),
            "n_distinct",
            F.when(is_pair, F.col("n_rows") - 1).alias("n_further"),
        )
        .groupBy("value", *PAIR)
        .agg(
            *[F.sum(name).alias(name) for name in ("n_rows", "n_distinct")],
            F.max("n_further").alias("n_further"),
        )
        .groupBy(*PAIR)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("n_rows") - F.sum(n_kept)).alias("n_violations"),
        )
    )
    pairs = [
        (table, a, b)
        for table, rows in tables.items()
        for a, b in permutations(rows.columns, 2)
    ]
    listed = local_table(
        session_of(tables), pairs, "table_name string, first string, second string"
    )
    found = listed.join(counts, PAIR, "left").fillna(0)
    return found.withColumnsRenamed({"first": "determinant", "second": "dependent"})


def foreign_keys(
    data: Tables, tables: Iterable[Table], min_percent: int = 90
) -> DataFrame:
    """Columns whose values mostly occur in some table's one-column primary key, declared or not.

    Instead of a join per column and table, the distinct values of all columns meet in one shuffle by
    value, where a group has at most one row per column.
    """
    tables, cells = list(tables), Cells(data)
    key_ids = {
        t.name: cells.column_id(t.name, t.primary_key[0])
        for t in tables
        if len(t.primary_key) == 1
    }
    column_id = F.col("column_id")
    parent_id = F.col("parent_id")

    keys_with_value = F.collect_list(
        F.when(column_id.isin(*key_ids.values()), column_id)
    )
    matches = [
        F.struct(
            F.lit(name).alias("parent_table"),
            F.lit(key_id).alias("parent_id"),
            F.sum(F.when(F.array_contains("keys", key_id), F.col("n_rows"))).alias(
                "n_matched"
            ),
        )
        for name, key_id in key_ids.items()
    ]
    declared = any_of(
        (column_id == cells.column_id(table.name, key.columns[0]))
        & (parent_id == key_ids[key.parent.name])
        for table, key in relations(tables)
        if key.parent.name in key_ids
    )
    found = (
        cells.value_counts()
        .withColumn("keys", keys_with_value.over(Window.partitionBy("cell_text")))
        .groupBy("column_id")
        .agg(F.sum("n_rows").alias("n_filled"), F.array(*matches).alias("matches"))
        .select("column_id", "n_filled", F.inline("matches"))
        .where(
            (column_id != parent_id)
            & (F.col("n_matched") * 100 >= F.col("n_filled") * min_percent)
        )
        .select(
            "column_id",
            "parent_table",
            "n_filled",
            "n_matched",
            declared.alias("declared"),
        )
    )
    return cells.named(found).withColumnsRenamed(
        {"table_name": "child_table", "column_name": "child_column"}
    )
