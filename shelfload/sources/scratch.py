"""Scratch directories on storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfload.session import is_local
from shelfload.sources.filesystem import FileSystem, literal_path

# Disabling dictionary encoding makes Parquet writes a third cheaper and keeps file size closer to in-memory size.
PLAIN_ENCODING = {"parquet.enable.dictionary": "false"}
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfload-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, in a folder named after the application."""
    return f"{_get_checkpoint_dir(spark)}/shelfload/{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates lineage, survives executor loss and gives Spark accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.options(**PLAIN_ENCODING).parquet(path, partitionBy=partition_by)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(literal_path(path))
    _materialized_paths[materialized_df] = path
    return materialized_df


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in the context finishes, instead of waiting for garbage collection.

    If the session already sets this option, it is left unchanged.
    """
    if spark.conf.get(SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP)


def release(materialized_df: DataFrame) -> None:
    """Delete the scratch folder backing a materialized DataFrame.

    Pass the exact object returned by ``materialize``. It must not be read afterwards.
    """
    path = _materialized_paths.pop(materialized_df)
    FileSystem(materialized_df.sparkSession, path).delete_folder(path)


def materialize_and_count(
    df: DataFrame, condition: Column | None = None, partition_by: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and, in the same pass, count the rows matching ``condition`` (all rows by default)."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    materialized_df = materialize(
        df.observe(observation, count_expr.alias("n")), partition_by
    )
    return materialized_df, observation.get["n"]


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that every later read sees the same partitions in the same order."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = _get_checkpoint_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()
