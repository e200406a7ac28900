from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfload.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    _BenchmarkWindows,
    contamination,
    drop_contaminated,
)
from shelfload.operators.frames import create_local_df
from tests.llm.made_up_corpus import documents, random_text, with_edge_case_rows
from tests.support import assert_rows_equal

QUESTION = random_text("question", 30)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (10, QUESTION[:90]),
    *[(20 + i, random_text(i, 14, ["a", "b"])) for i in range(6)],
    (2, "two, WORDS!"),
    (3, "École"),
    (4, "just five words of it"),
    (5, "?!"),
    (6, None),
    (None, "one"),
]
ROWS = with_edge_case_rows(
    [
        f"{random_text('before', 5)}: {QUESTION.upper().replace(' ', ', ')}",
        " ".join(QUESTION.split()[5:14]),
        " ".join(QUESTION.split()[20:]),
        "just five words of",
        "words of it, just five words of it",
        "école or École",
        f"{random_text('long', 30_000)} {QUESTION}",
        *[random_text(("chancy", i), 150, ["a", "b"]) for i in range(10)],
    ]
)


def _tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def _brute_force_contamination(doc_id: int | None, text: str | None) -> tuple:
    words = _tokenize(text)
    hits = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, _tokenize(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if item_words
        }
        for i in range(len(words)):
            if tuple(words[i : i + ngram_size]) in ngrams:
                hits.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    spans = zip(
        sorted(i for i in hits if i - 1 not in hits),
        sorted(i + 1 for i in hits if i + 1 not in hits),
    )
    return (
        doc_id,
        len(words),
        len(hits),
        tuple(spans),
        tuple(sorted(matched_ids - {None})),
        bool(hits),
    )


@pytest.fixture
def benchmark(spark):
    return create_local_df(spark, BENCHMARK_ITEMS, "item_id bigint, text string")


@pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_contamination_matches_brute_force(spark, no_broadcasts, benchmark, limit):
    result = contamination(
        documents(spark, ROWS), benchmark, max_broadcast_bytes=limit
    ).collect()
    actual = Counter(
        (*row[:3], tuple(row.hit_spans), tuple(row.item_ids), row.contaminated)
        for row in result
    )
    assert actual == Counter(_brute_force_contamination(*row) for row in ROWS)


def test_splits_words_only_on_non_alphanumeric_ascii(spark, benchmark):
    rows = [
        (codepoint, f"Two{chr(codepoint)}words")
        for codepoint in [*range(0x180), 0x2028, 0x212A, 0xFFFF, 0x1F600, 0x10FFFF]
    ]
    result_df = contamination(documents(spark, rows), benchmark).select(
        "doc_id", "n_words", "n_hit"
    )
    assert_rows_equal(
        result_df, *[_brute_force_contamination(*row)[:3] for row in rows]
    )


def test_drops_contaminated_rows(spark, benchmark):
    clean_rows = [row for row in ROWS if not _brute_force_contamination(*row)[-1]]
    assert_rows_equal(drop_contaminated(documents(spark, ROWS), benchmark), *clean_rows)


def test_shared_ngram_is_deduplicated_and_reports_all_item_ids(spark):
    preamble = random_text("preamble", 10)
    n_items = 5000
    items_df = spark.range(n_items).select(
        F.col("id").alias("item_id"), F.lit(preamble).alias("text")
    )
    assert _BenchmarkWindows(items_df, 10, max_broadcast_bytes=1000).is_small
    result = contamination(
        documents(spark, [(1, preamble), (2, QUESTION)]), items_df
    ).collect()
    assert {row.doc_id: row.item_ids for row in result} == {
        1: list(range(n_items)),
        2: [],
    }


def test_empty_benchmark_keeps_all_rows(spark, benchmark):
    assert_rows_equal(
        drop_contaminated(documents(spark, ROWS), benchmark.limit(0)), *ROWS
    )
