"""DataFrame utilities shared by the other operators."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Tables = Mapping[str, DataFrame]

COPIES_PER_TASK = 100_000
# Spark's minimum input split size.
MIN_SPLIT_BYTES = 4 << 20
# Below this size, the cost of a shuffle outweighs the gain in parallelism.
MIN_SPREAD_BYTES = 128 << 10
# This much Parquet can take a few hundred megabytes of memory when a task sorts or hashes it.
BYTES_PER_TASK = 8 << 20
# The size Spark reports for a source without size statistics.
UNKNOWN_BYTES = (1 << 63) - 1


def get_spark_session(tables: Tables) -> SparkSession:
    return next(iter(tables.values())).sparkSession


@lru_cache(maxsize=4096)
def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_not_null(names: Iterable[str]) -> Column:
    return reduce(operator.and_, [column(name).isNotNull() for name in names])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def prepend_literal_columns(rows: DataFrame, **labels: str | int | bool) -> DataFrame:
    """Add ``labels`` as literal columns before the existing columns."""
    return rows.select(
        *[F.lit(value).alias(name) for name, value in labels.items()], "*"
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, with a size known to the optimizer."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def source_bytes(rows: DataFrame) -> int:
    """Return the size of the largest stored source table. Unlike ``estimated_bytes``, it is not inflated by joins."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    relations = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    sizes = [int(str(leaf.computeStats().sizeInBytes())) for leaf in relations]
    return max((size for size in sizes if size < UNKNOWN_BYTES), default=0)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Tiny and large inputs are unchanged."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    underutilizes_cores = (
        MIN_SPREAD_BYTES < estimated_bytes(rows) < n_cores * MIN_SPLIT_BYTES / 2
    )
    return rows.repartition(n_cores) if underutilizes_cores else rows


def is_large(rows: DataFrame) -> bool:
    """Return whether the source size exceeds ``BYTES_PER_TASK`` per core."""
    return (
        source_bytes(rows)
        > BYTES_PER_TASK * rows.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_large(
    rows: DataFrame, key: Iterable[str], beside: DataFrame | None = None
) -> DataFrame:
    """Repartition a large input by ``key`` before a join or aggregation, scaling the partition count with its size.

    By default Spark coalesces partitions by compressed size, and keys compress so well that a task ends up
    sorting or hashing millions of rows. This shuffle replaces the one Spark would have added.
    Pass the other join side as ``beside`` to size by the larger input, so that both sides are co-partitioned.
    """
    larger_df = rows if beside is None else max(rows, beside, key=source_bytes)
    if not is_large(larger_df):
        return rows
    n_partitions = max(
        source_bytes(larger_df) // BYTES_PER_TASK,
        get_shuffle_partitions(rows.sparkSession),
    )
    return rows.repartition(n_partitions, *map(column, key))


def group_by_partition_bucket(rows: DataFrame) -> GroupedData:
    """Group rows into buckets of partitions for a two-level sketch merge, limiting the fan-in of each task."""
    n_partitions = max(
        get_shuffle_partitions(rows.sparkSession),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.withColumn(
        "_task_group", F.spark_partition_id() % math.isqrt(n_partitions)
    ).groupBy("_task_group")


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive ``select`` expression so that a downstream filter cannot inline and recompute it."""
    return F.explode(F.array(expr))


def repeat_rows(rows: DataFrame, count: str) -> DataFrame:
    """Repeat each row as many times as its ``count`` column specifies, splitting large counts across tasks."""
    batches_df = (
        rows.where(F.col(count) > 0)
        .withColumn(
            "_done",
            F.explode(F.sequence(F.lit(0), F.col(count) - 1, F.lit(COPIES_PER_TASK))),
        )
        .repartition(rows.sparkSession.sparkContext.defaultParallelism)
    )
    n_copies = F.least(F.col(count) - F.col("_done"), F.lit(COPIES_PER_TASK))
    return batches_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), n_copies))
    ).drop(count, "_done", "_copy")
