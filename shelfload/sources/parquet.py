"""Read tables from a data directory with one ``<name>.parquet`` file or folder per table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shelfload.concurrency import map_concurrently


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the named tables concurrently and return them in the given order."""
    names = list(names)
    return dict(
        zip(
            names,
            map_concurrently(
                spark, lambda name: read_table(spark, data_dir, name), names
            ),
        )
    )
