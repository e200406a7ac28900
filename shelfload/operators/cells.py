"""Two ways to aggregate all columns of many tables with one scan of each."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfload.operators.frames import (
    Tables,
    column,
    labelled,
    local_table,
    session_of,
    union_all,
)


def measure_columns(
    tables: Tables, measures: Callable[[Column], Sequence[Column]]
) -> DataFrame:
    """(table_name, column_name, *measures) for aggregates over each column's text. No rows are shuffled."""

    def measured(table: str, rows: DataFrame) -> DataFrame:
        texts = {name: column(name).cast("string") for name in rows.columns}
        columns = [
            F.struct(F.lit(name).alias("column_name"), *measures(text))
            for name, text in texts.items()
        ]
        return labelled(
            rows.agg(F.array(*columns).alias("columns")).select(F.inline("columns")),
            table_name=table,
        )

    return union_all(measured(table, rows) for table, rows in tables.items())


class Cells:
    """Some tables as one long table of texts, to group by value. Columns go by number, to keep shuffles narrow."""

    def __init__(self, tables: Tables) -> None:
        self._tables = tables
        self.names = [
            (table, name) for table, rows in tables.items() for name in rows.columns
        ]

    def column_id(self, table: str, name: str) -> int:
        return self.names.index((table, name))

    def columns(self) -> DataFrame:
        """(column_id, table_name, column_name) for every column."""
        numbered = [(column_id, *name) for column_id, name in enumerate(self.names)]
        return local_table(
            session_of(self._tables),
            numbered,
            "column_id int, table_name string, column_name string",
        )

    def values(self) -> DataFrame:
        """(column_id, cell_text) for every cell, null or not. Each table is scanned once."""

        def cells(table: str, rows: DataFrame) -> DataFrame:
            exploded = rows.select(
                F.posexplode(
                    F.array(*[column(name).cast("string") for name in rows.columns])
                )
            )
            column_id = F.col("pos") + self.column_id(table, rows.columns[0])
            return exploded.select(
                column_id.alias("column_id"), F.col("col").alias("cell_text")
            )

        return union_all(cells(table, rows) for table, rows in self._tables.items())

    def filled_values(self) -> DataFrame:
        return self.values().where(F.col("cell_text").isNotNull())

    def value_counts(self, with_nulls: bool = False) -> DataFrame:
        """(column_id, cell_text, n_rows) for every distinct value of every column."""
        values = self.values() if with_nulls else self.filled_values()
        return values.groupBy("column_id", "cell_text").agg(
            F.count("*").alias("n_rows")
        )

    def named(self, rows: DataFrame) -> DataFrame:
        """The rows with table_name and column_name in place of column_id."""
        rest = [name for name in rows.columns if name != "column_id"]
        tables, columns = (
            F.lit(list(names))[F.col("column_id")] for names in zip(*self.names)
        )
        return rows.select(
            tables.alias("table_name"), columns.alias("column_name"), *rest
        )

    def for_every_column(self, measures: DataFrame) -> DataFrame:
        """``named`` for one row per column, with zeros and nulls for the columns that have no row."""
        return (
            self.columns()
            .join(measures, "column_id", "left")
            .drop("column_id")
            .fillna(0)
        )
