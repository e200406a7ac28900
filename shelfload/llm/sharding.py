"""Shuffle rows uniformly into shards of exactly equal size, using only built-in Spark functions.

In a uniform permutation, the row counts sent from each partition to each shard follow a multivariate
hypergeometric distribution (Gustedt, "Efficient Sampling of Random Permutations", 2008). This small communication
matrix is sampled first. Each partition then permutes its rows and splits them according to its matrix row,
the rows are exchanged in a single shuffle, and each shard permutes the rows it receives.

When there are many shards, adjacent shards share a matrix column. Their rows are received and permuted
together and then split into equal ranges, which bounds both the matrix size and the work per row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfload.operators.frames import get_shuffle_partitions
from shelfload.sources.scratch import checkpoint_to_storage

# The matrix is broadcast, so input partitions are coalesced to keep it within this many cells.
MAX_MATRIX_CELLS = 1 << 20
MAX_MATRIX_COLUMNS = 64
# Number of low bits in which monotonically_increasing_id() stores the row number within a partition.
ROW_NUMBER_BITS = 33


@dataclass(frozen=True)
class _ShardLayout:
    """Shard boundaries in the global shuffled row order. A target is the group of shards in one matrix column."""

    n_rows: int
    n_shards: int

    @property
    def first_shards(self) -> range:
        """The first shard of each target."""
        return range(0, self.n_shards, math.ceil(self.n_shards / MAX_MATRIX_COLUMNS))

    def target_sizes(self) -> np.ndarray:
        base_size, remainder = divmod(self.n_rows, self.n_shards)
        return np.diff(
            [shard * base_size + min(shard, remainder) for shard in self.first_shards],
            append=self.n_rows,
        )

    def shard_start(self, shard: Column) -> Column:
        base_size, remainder = divmod(self.n_rows, self.n_shards)
        return shard.cast("bigint") * base_size + F.least(shard, F.lit(remainder))

    def target_start(self, target: Column) -> Column:
        return self.shard_start(target * self.first_shards.step)

    def shard_at(self, position: Column) -> Column:
        base_size, remainder = divmod(self.n_rows, self.n_shards)
        return F.greatest(
            _int_div(position, base_size + 1),
            _int_div(position - remainder, max(base_size, 1)),
        ).cast("int")

    def target_at(self, position: Column) -> Column:
        return _int_div(self.shard_at(position), self.first_shards.step)


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend.cast("bigint"), F.lit(divisor))


def _sample_multivariate_hypergeometric(
    rng: np.random.Generator, category_sizes: np.ndarray, sample_size: int
) -> np.ndarray:
    """Return the per-category counts of ``sample_size`` items sampled without replacement.

    NumPy's sampler is limited to a billion items. This one adds or removes items with equal probability
    until the sample has the requested size, which by symmetry gives a uniform subset.
    """
    sample_counts = np.zeros_like(category_sizes)
    while deficit := sample_size - sample_counts.sum():
        pool = category_sizes - sample_counts if deficit > 0 else sample_counts
        sample_counts += np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return sample_counts


def sample_communication_matrix(
    partition_sizes: np.ndarray, n_shards: int, seed: int
) -> np.ndarray:
    """Sample the number of rows each partition (matrix row) sends to each shard or shard group (matrix column).

    Remainder rows go to the first shards.
    """
    rng = np.random.default_rng(seed)
    remaining = np.array(partition_sizes, np.int64)
    target_sizes = _ShardLayout(int(remaining.sum()), n_shards).target_sizes()
    matrix = np.zeros((len(remaining), len(target_sizes)), np.int64)
    for target, size in enumerate(target_sizes):
        matrix[:, target] = _sample_multivariate_hypergeometric(rng, remaining, size)
        remaining -= matrix[:, target]
    return matrix


def _exclusive_prefix_sum(
    value_column: str, partition_by: str, order_by: str
) -> Column:
    return F.sum(value_column).over(
        Window.partitionBy(partition_by).orderBy(order_by)
    ) - F.col(value_column)


def _build_cell_offsets(
    spark: SparkSession, matrix: np.ndarray, layout: _ShardLayout
) -> DataFrame:
    """Return one row per non-zero matrix cell, with its offsets in the source partition and global arrival order."""
    cell, n_targets = F.col("cell"), matrix.shape[1]
    counts = F.split(F.lit(",".join(map(str, matrix.ravel().tolist()))), ",").cast(
        "array<bigint>"
    )
    return (
        spark.range(1)
        .select(F.posexplode(counts).alias("cell", "n_sent"))
        .select(
            "n_sent",
            _int_div(cell, n_targets).alias("source"),
            (cell % n_targets).alias("target"),
        )
        .where(F.col("n_sent") > 0)
        .withColumn("first_rank", _exclusive_prefix_sum("n_sent", "source", "target"))
        .withColumn(
            "first_arrival",
            layout.target_start(F.col("target"))
            + _exclusive_prefix_sum("n_sent", "target", "source"),
        )
    )


def _assign_targets(
    checkpointed_df: DataFrame, cell_offsets_df: DataFrame, seed: int
) -> DataFrame:
    """Permute rows within partitions, and assign a ``target`` and a contiguous ``arrival`` index ordered by target."""
    row_id = F.col("place")
    rank = F.col("rank")
    first_rank = F.col("first_rank")
    return (
        checkpointed_df.withColumn(
            "ticket", F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
        )
        .sortWithinPartitions("ticket")
        .withColumn("place", F.monotonically_increasing_id())
        .withColumns(
            {
                "source": F.shiftright(row_id, ROW_NUMBER_BITS),
                "rank": row_id % (1 << ROW_NUMBER_BITS),
            }
        )
        .join(F.broadcast(cell_offsets_df), "source")
        .where((rank >= first_rank) & (rank < first_rank + F.col("n_sent")))
        .withColumn("arrival", F.col("first_arrival") + rank - first_rank)
    )


def _shuffle_within_targets(
    assigned_df: DataFrame, layout: _ShardLayout, partitions_per_target: int, seed: int
) -> DataFrame:
    """Shuffle the rows and assign ``shard`` and ``slot``. Targets are split into random partitions, one per task."""
    target = F.col("target")
    position = F.col("position")
    sort_key = F.xxhash64(F.lit(seed), target.cast("int"), "arrival")
    partition_id = (
        target * partitions_per_target
        + F.pmod(F.xxhash64(sort_key), F.lit(partitions_per_target))
    ).cast("int")
    # The set of arrival indices depends only on the row count, so partition sizes are computed without a scan.
    arrivals_df = assigned_df.sparkSession.range(layout.n_rows).toDF("arrival")
    grouped_arrivals = arrivals_df.withColumn(
        "target", layout.target_at(F.col("arrival"))
    ).groupBy(target, partition_id.alias("piece"))
    first_position = layout.target_start(target) + _exclusive_prefix_sum(
        "count", "target", "piece"
    )
    partition_offsets_df = grouped_arrivals.count().select(
        "piece", first_position.alias("first_position")
    )
    partition_window = Window.partitionBy("piece").orderBy("ticket")
    return (
        assigned_df.withColumns({"ticket": sort_key, "piece": partition_id})
        .join(F.broadcast(partition_offsets_df), "piece")
        .repartitionById(
            len(layout.first_shards) * partitions_per_target, F.col("piece")
        )
        .withColumn(
            "position",
            F.col("first_position") + F.row_number().over(partition_window) - 1,
        )
        .withColumn("shard", layout.shard_at(position))
        .withColumn("slot", position - layout.shard_start(F.col("shard")))
    )


def shuffle_into_shards(
    rows: DataFrame, n_shards: int = 16, seed: int = 0
) -> DataFrame:
    """Assign each row a uniformly random ``shard`` and a contiguous ``slot`` within it, both zero-based.

    Shard sizes differ by at most one row. The result is ordered by shard and slot, and no task holds
    a whole shard of a large table. The result is deterministic for a given seed and input partitioning.

    Assignment ignores column values, so nulls, long texts, ties and duplicates get no special handling, and duplicates
    are not co-located. With fewer rows than shards, the last shards are empty. Columns named shard or slot are replaced.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    aliases = [f"carried_{index}" for index in range(len(rows.columns))]
    checkpointed_df = checkpoint_to_storage(
        rows.toDF(*aliases).coalesce(
            MAX_MATRIX_CELLS // min(n_shards, MAX_MATRIX_COLUMNS)
        )
    )
    row_counts = dict(checkpointed_df.groupBy(F.spark_partition_id()).count().collect())
    partition_sizes = np.array(
        [
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0) + 1)
        ]
    )
    layout = _ShardLayout(int(partition_sizes.sum()), n_shards)
    matrix = sample_communication_matrix(partition_sizes, n_shards, seed)
    assigned_df = _assign_targets(
        checkpointed_df, _build_cell_offsets(rows.sparkSession, matrix, layout), seed
    )
    partitions_per_target = math.ceil(
        max(get_shuffle_partitions(rows.sparkSession), len(partition_sizes))
        / matrix.shape[1]
    )
    sharded_df = _shuffle_within_targets(
        assigned_df, layout, partitions_per_target, seed
    )
    shard_columns = ("shard", "slot")
    passthrough_columns = [
        F.col(alias).alias(name)
        for alias, name in zip(aliases, rows.columns)
        if name.lower() not in shard_columns
    ]
    return sharded_df.select(*passthrough_columns, *shard_columns)


def write_shards(
    rows: DataFrame, output_dir: str, n_shards: int = 16, seed: int = 0
) -> None:
    """Write the output of ``shuffle_into_shards`` to a new directory as Parquet, partitioned as ``shard=<n>``."""
    sharded_df = shuffle_into_shards(rows, n_shards, seed)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
