"""Tests for operators that avoid full sorts and all-pairs comparisons, checked against naive implementations."""

from __future__ import annotations

import random
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from shelfload.operators import similarity
from shelfload.operators.frames import COPIES_PER_TASK, create_local_df, repeat_rows
from shelfload.operators.graph import connected_components, resolve_chains
from shelfload.operators.ordering import nth_smallest, preview, with_preceding_sum
from tests.support import assert_rows_equal, texts


def test_ordered_preview_is_deterministic(spark):
    assert [
        row.id
        for row in preview(spark.range(100).repartition(4), 3, [F.desc("id")]).collect()
    ] == [99, 98, 97]
    assert preview(spark.range(100)).count() == 5


@pytest.mark.parametrize("n", [1, 50])
def test_nth_smallest(spark, n):
    groups = {
        size: random.Random(size).sample(range(-(10**12), 10**12), size)
        for size in (1, 49, 50, 51, 3000)
    }
    df = create_local_df(
        spark,
        [(size, value) for size in groups for value in groups[size]],
        "size int, value bigint",
    )
    expected = [
        (size, sorted(values)[n - 1]) for size, values in groups.items() if size >= n
    ]
    assert_rows_equal(nth_smallest(df, "size", "value", n), *expected)


def test_running_sums_carry_across_bands(spark):
    numbers = sorted(random.Random(0).sample(range(-500, 500), 80))
    df = create_local_df(spark, [(number,) for number in numbers], "n int")
    result_df = with_preceding_sum(
        df, "before", F.col("n"), order_by="n", band=F.floor(F.col("n") / 30)
    )
    assert_rows_equal(result_df, *zip(numbers, accumulate(numbers, initial=0)))


def test_repeat_rows_handles_counts_above_per_task_limit(spark):
    counts = {"none": 0, "one": 1, "many": 2 * COPIES_PER_TASK + 1}
    repeated_df = repeat_rows(
        create_local_df(spark, counts.items(), "name string, n bigint"), "n"
    )
    assert_rows_equal(
        repeated_df.groupBy("name").count(), ("one", 1), ("many", counts["many"])
    )


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    nodes = random.Random(0).sample(range(400), 400)
    chain = nodes[:150]
    star = nodes[150:380]
    ring = nodes[380:]
    edges = [
        *pairwise(chain),
        *[(star[0], node) for node in star],
        *pairwise([*ring, ring[0]]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(create_local_df(spark, edges, "a int, b int")), *expected
    )


def test_long_chains_resolve_and_cycles_return_null(spark):
    chain = [(node, node - 1 if node else None) for node in range(70)]
    cycle_with_tail = [(100, 101), (101, 102), (102, 100), (103, 100), (104, 103)]
    resolved_df = resolve_chains(
        create_local_df(spark, chain + cycle_with_tail, "node int, next int")
    )
    assert_rows_equal(
        resolved_df,
        *[(node, 0, node) for node, _ in chain],
        *[(node, None, None) for node, _ in cycle_with_tail],
    )


def _bounded_edit_distance(
    a: str, b: str, max_edits: int = similarity.MAX_EDITS
) -> int:
    """Return the edit distance if it is at most ``max_edits``, otherwise some value above ``max_edits``."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not (a and b and max_edits):
        return max(len(a), len(b))
    return 1 + min(
        _bounded_edit_distance(rest_a, rest_b, max_edits - 1)
        for rest_a, rest_b in [(a[1:], b), (a, b[1:]), (a[1:], b[1:])]
    )


def test_similar_pairs_match_brute_force(spark, monkeypatch):
    rng, alphabet = random.Random(0), "abé📘"

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    threshold = similarity.MAX_DELETION_LENGTH
    originals = [
        "".join(rng.choices(alphabet, k=length))
        for length in (1, 3, 9, threshold - 1, threshold + 1, 300)
    ]
    large_block = [
        ("crowded", add_typos(text)) for text in originals for _ in range(25)
    ]
    rows = [
        (f"{i:03}", *row)
        for i, row in enumerate(
            [*large_block, *[("quiet", add_typos("abba")) for _ in range(8)]]
        )
    ]
    expected = [
        (id_a, id_b, distance)
        for (id_a, block_a, a), (id_b, block_b, b) in combinations(rows, 2)
        if block_a == block_b
        and (distance := _bounded_edit_distance(a, b)) <= similarity.MAX_EDITS
    ]
    monkeypatch.setattr(similarity, "ROWS_PER_SHARD", 3)
    rows_with_nulls = [("x", None, "abba"), ("y", None, "abba"), ("z", "quiet", None)]
    assert_rows_equal(
        similarity.find_similar_pairs(
            texts(spark, "id block text", *rows, *rows_with_nulls)
        ),
        *expected,
    )


def test_long_texts_with_shared_substring_avoid_all_pairs_comparison(spark):
    rng = random.Random(0)

    def make_name(index: int) -> str:
        prefix, suffix = ("".join(rng.choices("abcdefgh", k=8)) for _ in range(2))
        return f"{prefix * (index % 2)}the very long and learned society of friends of the library, branch of {suffix}"

    names = [make_name(index) for index in range(120)]
    names += [f"x{text[:40]}{text[41:]}" for text in names[:20]]
    df = texts(
        spark,
        "id block text",
        *[(f"{i:03}", "one address", text) for i, text in enumerate(names)],
    )
    signature_counts_df = (
        similarity._signed(df)
        .groupBy("signature")
        .agg(F.count_distinct("id").alias("n"))
    )
    assert signature_counts_df.agg(F.max("n")).first()[0] <= similarity.SMALL_BLOCK
    pairs = [
        (f"{a:03}", f"{b:03}", _bounded_edit_distance(names[a], names[b]))
        for a, b in combinations(range(len(names)), 2)
    ]
    assert_rows_equal(
        similarity.find_similar_pairs(df),
        *[pair for pair in pairs if pair[2] <= similarity.MAX_EDITS],
    )


@pytest.mark.parametrize("max_per_third", [0, 3, 1000])
def test_signatures_are_refined_only_for_frequent_thirds_without_losing_pairs(
    spark, monkeypatch, max_per_third
):
    rng, names = random.Random(1), {""}
    for length in (
        1,
        2,
        4,
        5,
        9,
        13,
        similarity.MAX_DELETION_LENGTH - 1,
        similarity.MAX_DELETION_LENGTH + 1,
        300,
    ):
        original = "".join(rng.choices("abé📘", k=length))
        for _ in range(25):
            text = original
            for _ in range(rng.randrange(3)):
                pos = rng.randrange(len(text) + 1)
                text = (
                    text[:pos]
                    + rng.choice(["", *"abé📘"])
                    + text[pos + rng.randrange(2) :]
                )
            names.add(text)
    rows = [(f"{i:03}", "one day", text) for i, text in enumerate(sorted(names))]
    original_signed = similarity._signed
    refined_counts = []
    monkeypatch.setattr(similarity, "MAX_TEXTS_PER_THIRD", max_per_third)
    monkeypatch.setattr(
        similarity,
        "_signed",
        lambda df: refined_counts.append(df.count()) or original_signed(df),
    )

    pairs = [
        (id_a, id_b, _bounded_edit_distance(a, b))
        for (id_a, _, a), (id_b, _, b) in combinations(rows, 2)
    ]
    result_df = similarity.find_similar_pairs(texts(spark, "id block text", *rows))
    assert_rows_equal(
        result_df, *[pair for pair in pairs if pair[2] <= similarity.MAX_EDITS]
    )
    assert (
        refined_counts[0]
        in {0: [len(rows)], 3: range(1, len(rows)), 1000: [0]}[max_per_third]
    )
