from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfload import Field, ForeignKey, Table
from shelfload.operators import constraints, joins
from shelfload.operators.reconcile import reconcile
from tests.support import (
    assert_rows_equal,
    row_multiset,
    with_read_counter,
    get_query_plan,
    settings,
    texts,
)

SHELF = Table(
    "shelf", (Field.text("room"), Field.text("shelf_no")), ("room", "shelf_no")
)
COPY = Table(
    "copy",
    (Field.text("copy_id"), Field.text("in_room"), Field.text("on_shelf")),
    ("copy_id",),
    (ForeignKey(("in_room", "on_shelf"), SHELF),),
)


@pytest.fixture(params=["10MB", "-1"], ids=["broadcast", "shuffled"])
def either_join(request, spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield


@pytest.fixture
def child(spark):
    return texts(
        spark,
        "id key",
        ("1", "a"),
        ("1", "a"),
        ("2", "A"),
        ("3", None),
        ("4", None),
        ("5", ""),
    )


def test_keep_matched_drops_null_keys_without_fan_out(spark, either_join, child):
    parent = texts(spark, "key", ("a",), ("a",), ("",), (None,))
    assert_rows_equal(
        joins.keep_matched(child, parent, "key"), ("1", "a"), ("1", "a"), ("5", "")
    )
    assert_rows_equal(
        joins.drop_matched(child, parent, "key"), ("2", "A"), ("3", None), ("4", None)
    )


def test_null_key_is_orphan_unless_parent_has_null_key(spark, either_join, child):
    parent_without_null = texts(spark, "key", ("a",), ("",))
    parent_with_null = texts(spark, "key", ("a",), (None,), (None,))
    assert_rows_equal(
        joins.find_orphans(child, parent_with_null, "key"), ("2", "A"), ("5", "")
    )
    assert_rows_equal(
        joins.find_orphan_keys(child, parent_without_null, "key"),
        ("A",),
        (None,),
        (None,),
    )


@pytest.mark.parametrize(
    "parent_keys, n_matched", [(["a", "a"], 2), (["a", None, None], 4)]
)
def test_null_key_affects_coverage_but_never_violates_foreign_key(
    spark, child, parent_keys, n_matched
):
    parent = Table("parent", (Field.text("key"),), ("key",))
    tables = [
        Table(
            "child",
            (Field.text("id"), Field.text("key")),
            ("id",),
            (ForeignKey(("key",), parent),),
        )
    ]
    data = {"child": child, "parent": texts(spark, "key", *zip(parent_keys))}
    coverage_df = constraints.foreign_key_coverage(data, tables).select(
        "matched", "n_rows"
    )
    assert_rows_equal(coverage_df, (True, n_matched), (False, 6 - n_matched))
    assert_rows_equal(
        constraints.foreign_key_violations(data, tables).select("key_value"),
        ("A",),
        ("",),
    )


def test_composite_keys_are_compared_per_column(spark, either_join):
    data = {
        "shelf": texts(
            spark,
            SHELF.columns,
            ("a,b", "c"),
            ("x", "1"),
            ("x", "1"),
            ("x", None),
            (None, "2"),
        ),
        "copy": texts(
            spark,
            COPY.columns,
            ("1", "a,b", "c"),
            ("2", "a", "b,c"),
            ("3", "y", None),
            ("4", "x", "1"),
        ),
    }
    assert_rows_equal(
        constraints.foreign_key_violations(data, [COPY]),
        ("copy", "in_room,on_shelf", "a,b,c", "shelf", 1),
    )
    assert_rows_equal(
        constraints.primary_key_violations(data, [SHELF]),
        ("shelf", "x,1", "duplicate", 2),
        ("shelf", None, "null", 2),
    )


def test_lookup_broadcasts_only_small_parents(spark):
    child = spark.range(1000)
    assert "BroadcastHashJoin" in get_query_plan(
        joins.lookup(child, spark.range(1000), "id", "inner")
    )
    assert "Broadcast" not in get_query_plan(
        joins.lookup(child, spark.range(10**9), "id", "inner")
    )


FIXED_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.mark.parametrize("hot_key", [7, None])
@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["different rows", "copies of one row"]
)
def test_lookup_spreads_skewed_key_across_partitions(
    spark, no_broadcasts, hot_key, columns
):
    n_rows, id_col = 30_000, F.col("id")
    key = F.when(id_col % 3 == 0, hot_key).otherwise(id_col).cast("int")
    child = spark.range(n_rows, numPartitions=1).withColumn("key", key).select(columns)
    parent = spark.range(n_rows).select(
        id_col.alias("key"), (id_col * 2).alias("doubled")
    )
    with settings(spark, FIXED_PARTITIONS_CONF):
        is_correct = F.col("doubled").eqNullSafe(F.col("key") * 2)
        by_partition = joins.lookup(child, parent, "key").groupBy(
            F.spark_partition_id()
        )
        _, partition_sizes, correct_counts = zip(
            *by_partition.agg(F.count("*"), F.count_if(is_correct)).collect()
        )
    assert sum(partition_sizes) == sum(correct_counts) == n_rows
    assert max(partition_sizes) < 2 * n_rows / 16


def test_salting_is_independent_of_row_order(spark, no_broadcasts):
    rows = [
        ("hot", *values)
        for values in [("a", None), (None, "a"), ("b", "c"), (None, None)] * 30
    ]

    def get_partition_assignments(ordered_rows: list[tuple]) -> Counter:
        child = texts(spark, "key x y", *ordered_rows).repartition(2, "key")
        joined_df = joins.lookup(child, texts(spark, "key", ("hot",)), "key")
        return row_multiset(joined_df.withColumn("task", F.spark_partition_id()))

    with settings(spark, FIXED_PARTITIONS_CONF):
        assignments = get_partition_assignments(rows)
        assert len({row[-1] for row in assignments}) > 8
        assert get_partition_assignments(rows[::-1]) == assignments


def test_hot_key_threshold_depends_on_shuffle_partition_count(spark):
    id_col = F.col("id")
    key = F.when(id_col % 2 == 0, -1).when(id_col % 5000 == 1, -2).otherwise(id_col)
    with settings(spark, {"spark.sql.shuffle.partitions": "2500"}):
        hot_hashes = joins._hot_hashes(spark.range(100_000, numPartitions=2), key)
    assert hot_hashes == {16_384: [-1], 4: [-2]}


def test_shared_key_sample_is_lazy_and_detects_skew_for_each_key(spark):
    id_col = F.col("id")
    keys = {
        "a": F.when(id_col % 5 == 0, -1).otherwise(id_col),
        "b": F.when(id_col % 2 == 0, id_col),
    }
    df = spark.range(5000, numPartitions=2).withColumns(keys)
    instrumented_df, read_counter = with_read_counter(df)
    sample = joins.KeySample(instrumented_df, keys)
    assert (
        joins.lookup(df, spark.range(5), {"a": "id"}, "left_semi", like=sample).count()
        == 4
    )
    assert read_counter.value == 0
    for key_hash in map(F.xxhash64, keys):
        assert (
            joins._hot_hashes(sample, key_hash) == joins._hot_hashes(df, key_hash) != {}
        )
    assert read_counter.value == 2 * 5000


def test_reconcile_reports_count_mismatches_and_missing_tables(spark):
    one_row_df = spark.range(1)
    two_row_df = spark.range(2)
    counts_df = reconcile(
        {"same": two_row_df, "shrunk": two_row_df, "gone": one_row_df},
        {"same": two_row_df, "shrunk": one_row_df},
    )
    assert_rows_equal(
        counts_df,
        ("same", 2, 2, True),
        ("shrunk", 2, 1, False),
        ("gone", 1, None, False),
    )
