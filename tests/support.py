"""Helpers for building small DataFrames and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfload.operators.frames import create_local_df
from shelfload.queries.shared_sql import STAGED_COLUMNS


def texts(
    spark: SparkSession, column_names: str | Sequence[str], *rows: Sequence[str | None]
) -> DataFrame:
    """Create a DataFrame of string columns. ``column_names`` is a sequence or a space-separated string."""
    columns = column_names.split() if isinstance(column_names, str) else column_names
    return create_local_df(
        spark, rows, ", ".join(f"`{name}` string" for name in columns)
    )


def make_staged_tables(
    spark: SparkSession, tables: Mapping[str, Sequence[tuple]]
) -> dict[str, DataFrame]:
    """Create DataFrames for the six staged tables; those missing from ``tables`` are empty."""
    return {
        name: texts(spark, columns, *tables.get(name, []))
        for name, columns in STAGED_COLUMNS.items()
    }


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> dict:
    """Apply a column function to each value and return a mapping of input to result."""
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function(F.col("value"))).collect())


def fail_on_read(df: DataFrame) -> DataFrame:
    """Simulate a lost input by returning a DataFrame with the same schema that fails any task reading it."""
    return df.repartition(2).where(
        F.when(F.spark_partition_id() < 0, True).otherwise(F.raise_error("lost input"))
    )


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())
    return str(directory)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)
    return (
        df.rdd.map(lambda row: read_counter.add(1) or row).toDF(df.schema),
        read_counter,
    )


def row_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset of tuples, ignoring order but preserving duplicates."""
    return Counter(tuple(row) for row in df.collect())


def assert_rows_equal(actual_df: DataFrame, *expected_rows: tuple) -> None:
    actual = row_multiset(actual_df)
    expected = Counter(expected_rows)
    assert (
        actual == expected
    ), f"unexpected: {actual - expected}, missing: {expected - actual}"


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, comparing doubles to 12 significant digits."""

    def normalize_rows(table: pa.Table) -> Counter:
        rows = zip(*[column.to_pylist() for column in table.columns])
        return Counter(
            tuple(
                f"{value + 0:.12g}" if isinstance(value, float) else value
                for value in row
            )
            for row in rows
        )

    actual = actual_df.toArrow()
    expected = create_duckdb_connection(data_dir).sql(sql).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    unexpected = normalize_rows(actual) - normalize_rows(expected)
    missing = normalize_rows(expected) - normalize_rows(actual)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected.most_common(5)}, missing: {missing.most_common(5)}"


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_parquet_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of each Parquet file under ``directory``, to verify that it was not rewritten."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(str(directory).removeprefix("file:")).rglob("*.parquet")
    }
