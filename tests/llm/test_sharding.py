from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfload.llm.sharding import (
    MAX_MATRIX_COLUMNS,
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.made_up_corpus import documents, with_edge_case_rows
from tests.support import row_multiset, get_query_plan, settings


@pytest.mark.parametrize("n_shards", [1, 5, 67, 200])
def test_assigns_each_row_a_unique_slot_in_balanced_shards(spark, n_shards):
    rows = [*with_edge_case_rows(["long " * 100_000, *"abc"]), *[(7, "copy")] * 60]
    sharded_rows = shuffle_into_shards(documents(spark, rows), n_shards).collect()
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    assert [row[2:] for row in sharded_rows] == sorted(
        (i % n_shards, i // n_shards) for i in range(len(rows))
    )


def test_communication_matrix_follows_hypergeometric_distribution():
    n_draws = 4000
    observed = Counter(
        sample_communication_matrix(np.array([3, 0, 7]), 2, seed)[0, 0]
        for seed in range(n_draws)
    )
    for count in range(4):
        probability = math.comb(3, count) * math.comb(7, 5 - count) / math.comb(10, 5)
        assert observed[count] / n_draws == pytest.approx(probability, abs=0.025)


def test_communication_matrix_is_exact_for_a_trillion_rows():
    sizes = np.random.default_rng(0).integers(10**8, size=20_000)
    matrix = sample_communication_matrix(sizes, 16, seed=0)
    assert (
        matrix.min() >= 0
        and np.array_equal(matrix.sum(axis=1), sizes)
        and np.ptp(matrix.sum(axis=0)) <= 1
    )


def test_shuffle_is_random_reproducible_and_balanced_across_partitions(spark):
    df = spark.range(8000, numPartitions=3)
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        shuffled_df, same_seed_df, other_seed_df = (
            shuffle_into_shards(df, 4, seed) for seed in (1, 1, 2)
        )
        ids, shards, slots, partition_ids = np.array(
            shuffled_df.withColumn("task", F.spark_partition_id()).collect()
        ).T
        assert (
            row_multiset(shuffled_df)
            == row_multiset(same_seed_df)
            != row_multiset(other_seed_df)
        )
    for a, b in [(ids, shards), (ids, slots), (ids[1:], ids[:-1])]:
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.04
    assert np.bincount(partition_ids).max() < 1.3 * 8000 / 16
    assert "Python" not in get_query_plan(shuffled_df)


def test_large_shard_counts_share_a_bounded_number_of_matrix_columns(spark):
    n_rows, n_shards = 50_000, 3001
    assert sample_communication_matrix(
        np.full(1000, 10**8), 10**6, seed=0
    ).shape == (1000, MAX_MATRIX_COLUMNS)
    ids, shards, slots = np.array(
        shuffle_into_shards(spark.range(n_rows, numPartitions=5), n_shards).collect()
    ).T
    assert sorted(ids) == list(range(n_rows))
    assert list(zip(shards, slots)) == sorted(
        (i % n_shards, i // n_shards) for i in range(n_rows)
    )
    for a, b in [(ids, shards), (ids, slots), (ids[1:], ids[:-1])]:
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.02


def test_written_shards_are_in_slot_order(spark, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "6"}):
        write_shards(spark.range(101), str(tmp_path / "out"), n_shards=2)
    part_files = sorted((tmp_path / "out/shard=0").glob("*.parquet"))
    assert [
        row.slot
        for path in part_files
        for row in spark.read.parquet(str(path)).collect()
    ] == list(range(51))
