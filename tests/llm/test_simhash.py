from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from shelfload.llm import simhash
from shelfload.operators.frames import create_local_df
from tests.llm.made_up_corpus import (
    Document,
    documents,
    random_text,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, get_query_plan


def _reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def _signed(value: int) -> int:
    return value - (value >> 63 << 64)


def _brute_force_groups(rows: list[Document]) -> list[list[tuple]]:
    """Return near-duplicate groups of (doc_id, fingerprint) by comparing all pairs."""
    groups = []
    for doc_id, text in rows:
        fingerprint = _reference_simhash(text)
        matching_groups = [
            group
            for group in groups
            if any((fingerprint ^ other).bit_count() <= 3 for _, other in group)
        ]
        groups = [
            *(group for group in groups if group not in matching_groups),
            sum(matching_groups, [(doc_id, fingerprint)]),
        ]
    return groups


def _make_near_duplicates() -> list[Document]:
    rng, texts = random.Random(0), []
    for seed in range(4):
        words = random_text(seed, 400).split()
        for _ in range(25):
            words[rng.randrange(400)] = str(rng.random())
            texts.append(" ".join(words))
    return with_edge_case_rows(
        [*texts, texts[50].upper(), "two\twords", "word " * 30_000]
    )


def test_near_duplicate_groups_match_brute_force(spark, no_broadcasts):
    rows = _make_near_duplicates()
    expected = [
        (
            doc_id,
            _signed(fingerprint),
            min(
                (member_id for member_id, _ in group if member_id is not None),
                default=None,
            ),
        )
        for group in _brute_force_groups(rows)
        for doc_id, fingerprint in group
    ]
    assert any(
        len({fingerprint for _, fingerprint in group}) > 3
        for group in _brute_force_groups(rows)
    )
    assert_rows_equal(simhash.near_duplicate_groups(documents(spark, rows)), *expected)


def test_keeps_one_row_per_group_and_shuffles_text_once(spark, no_broadcasts):
    rows = _make_near_duplicates()
    min_ids = [
        min((doc_id for doc_id, _ in group if doc_id is not None), default=None)
        for group in _brute_force_groups(rows)
    ]
    deduped_df = simhash.drop_near_duplicates(documents(spark, [*rows, *rows]))
    assert_rows_equal(deduped_df.select("doc_id"), *zip(min_ids))
    assert (
        len(
            re.findall(
                r"Exchange\nInput .*text#.*\nArguments: hashpartitioning",
                get_query_plan(deduped_df),
            )
        )
        == 1
    )


def test_splits_oversized_buckets_without_losing_near_duplicate_pairs(spark):
    rng = random.Random(0)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [*rng.sample(range(63), 23), 63]
    fingerprints = list(
        {
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randrange(5)))
            for _ in range(150)
        }
    )
    fingerprints_df = create_local_df(
        spark, zip(map(_signed, fingerprints)), "fingerprint bigint"
    )
    buckets = [
        row.members
        for row in simhash._build_candidate_buckets(
            fingerprints_df, max_distance=3, max_bucket=12
        ).collect()
    ]
    candidate_pairs = {(a, b) for members in buckets for a in members for b in members}
    assert max(map(len, buckets)) <= 12
    assert {
        (_signed(a), _signed(b))
        for a in fingerprints
        for b in fingerprints
        if 0 < (a ^ b).bit_count() <= 3
    } <= candidate_pairs


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    [expected] = spark.range(1).select(F.xxhash64(F.lit("tiny text é"))).first()
    assert simhash.simhash("Tiny  TEXT é".encode(), 3) == expected
