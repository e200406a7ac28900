"""Tests for block-based discovery of candidate keys and functional dependencies, checked against naive counts."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations_with_replacement, permutations

import pyarrow as pa
import pytest

from shelfload.operators import discovery, value_blocks
from shelfload.operators.value_blocks import ValueBlocks
from tests.support import assert_rows_equal, get_query_plan, texts

COLUMN_NAMES = ["loan.id", "member", "block", "title", "unused"]


def _make_loans() -> list[tuple]:
    rng = random.Random(0)

    def sample_value(cardinality: int, *hot_values: str | None) -> str | None:
        return rng.choice(
            [*hot_values, *[str(rng.randrange(cardinality)) for _ in range(3)]]
        )

    loans = [
        (
            sample_value(5000),
            sample_value(90, "walk-in", None),
            sample_value(2, ""),
            sample_value(60, None, "é "),
            None,
        )
        for _ in range(2000)
    ]
    return [*loans, *loans[:100], *[(None,) * len(COLUMN_NAMES)] * 3]


def _non_null_pairs(rows: list[tuple], a: str, b: str) -> list[tuple]:
    return [
        pair
        for row in rows
        if None
        not in (pair := (row[COLUMN_NAMES.index(a)], row[COLUMN_NAMES.index(b)]))
    ]


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(value_blocks, "ROWS_PER_BLOCK", 50)


def test_rows_are_shuffled_at_most_once_per_column_and_block_size_is_bounded_under_skew(
    spark,
):
    df = texts(spark, COLUMN_NAMES, *_make_loans())
    block_sizes = Counter()
    for block, arrow_bytes in ValueBlocks.suiting(df).deal(df).collect():
        block_sizes[block] += len(pa.ipc.open_stream(arrow_bytes).read_all())
    assert block_sizes.total() <= len(COLUMN_NAMES) * len(_make_loans())
    assert (
        max(block_sizes.values())
        <= value_blocks.HOT_BLOCKS * value_blocks.ROWS_PER_BLOCK
    )


def test_distinct_pair_counts_aggregate_across_blocks(spark):
    rows = list(set(_make_loans()))
    expected = [
        (a, None if a == b else b, len(rows), len(set(_non_null_pairs(rows, a, b))))
        for a, b in combinations_with_replacement(COLUMN_NAMES, 2)
    ]
    result_df = discovery.candidate_keys(
        {"loans": texts(spark, COLUMN_NAMES, *_make_loans())}
    )
    assert_rows_equal(result_df.drop("table_name", "verdict"), *expected)


def test_dependency_counts_aggregate_across_blocks_without_exploding_column_pairs(
    spark,
):
    def count_rows_and_violations(a: str, b: str) -> tuple[int, int]:
        pairs = _non_null_pairs(_make_loans(), a, b)
        mode_counts = {
            value: n_rows
            for (value, _), n_rows in reversed(Counter(pairs).most_common())
        }
        return len(pairs), len(pairs) - sum(mode_counts.values())

    result_df = discovery.dependencies(
        {
            "loans": texts(spark, COLUMN_NAMES, *_make_loans()),
            "tags": texts(spark, "tag", ("new",)),
        }
    )
    assert_rows_equal(
        result_df,
        *[
            ("loans", a, b, *count_rows_and_violations(a, b))
            for a, b in permutations(COLUMN_NAMES, 2)
        ],
    )
    assert "hashpartitioning(block" in get_query_plan(result_df)
