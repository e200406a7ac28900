from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfload.llm.fingerprints import add_fingerprints, estimate_jaccard_similarity
from tests.llm.made_up_corpus import documents, random_text, with_edge_case_rows
from tests.support import row_multiset, texts


def _generalised_jaccard(a: str, b: str) -> float:
    counts_a = Counter(a.lower().split())
    counts_b = Counter(b.lower().split())
    return (counts_a & counts_b).total() / (counts_a | counts_b).total()


def test_similarity_estimate_approximates_weighted_jaccard(spark):
    zipf_vocab = [
        word
        for rank, word in enumerate(random_text("vocabulary", 80).split(), 1)
        for _ in range(200 // rank)
    ]
    pairs = [
        ("a", "a a"),
        ("a " * 90 + "b " * 10, "a " * 10 + "b " * 90),
        ("a " * 100_000, "a " * 70_000 + "b"),
        ("One two\nthree", " three TWO one"),
        ("nothing shared", "at all"),
        (random_text("start", 600), random_text("start", 400)),
        *[
            (
                random_text(("a", size), size, zipf_vocab),
                random_text(("b", size), 300, zipf_vocab),
            )
            for size in (30, 300, 3000)
        ],
    ]
    fingerprints_df = add_fingerprints(
        texts(spark, "a b", *pairs), {"a": "of_a", "b": "of_b"}, n_samples=2500
    )
    for a, b, estimate in fingerprints_df.select(
        "a", "b", estimate_jaccard_similarity(F.col("of_a"), F.col("of_b"))
    ).collect():
        exact = _generalised_jaccard(a, b)
        assert estimate == pytest.approx(
            exact, abs=4 * (exact * (1 - exact) / 2500) ** 0.5
        )


def test_fingerprint_depends_only_on_document_text(spark):
    rows = with_edge_case_rows(random_text(i, 50) for i in range(10))
    single_partition, multi_partition = (
        row_multiset(add_fingerprints(documents(spark, rows, n_partitions)))
        for n_partitions in (1, 12)
    )
    assert single_partition == multi_partition and single_partition.total() == len(rows)
    text_fingerprints = {
        (text, fingerprint) for _, text, fingerprint in single_partition
    }
    assert len(text_fingerprints) == len({text for _, text in rows})
    assert {
        text for text, fingerprint in text_fingerprints if fingerprint == "0" * 512
    } == {None, "", " \t\r\n\x0b\x0c", "\n\n"}
