from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest

from shelfload.llm import substring_dedup
from shelfload.llm.substring_dedup import DifferenceCover, remove_repeated_passages
from tests.llm.made_up_corpus import (
    Document,
    documents,
    random_text,
    with_edge_case_rows,
)


def _brute_force_substring_dedup(rows: list[Document], window: int) -> Counter:
    tokenized_rows = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, words in sorted(row for row in tokenized_rows if row[0] is not None):
        for start in range(len(words) - window + 1):
            min_id_by_window.setdefault(tuple(words[start : start + window]), doc_id)
    expected = Counter()
    for doc_id, words in tokenized_rows:
        starts = range(len(words) - window + 1) if doc_id is not None else []
        duplicate_starts = [
            start
            for start in starts
            if min_id_by_window[tuple(words[start : start + window])] < doc_id
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        expected[doc_id, len(words), len(removed_indices), remaining_words] += 1
    return expected


def _outcome(df) -> Counter:
    return Counter(
        (r.doc_id, r.n_words, r.n_removed, tuple((r.text or "").encode().split()))
        for r in df.collect()
    )


@pytest.mark.parametrize(
    "window, cover",
    [(13, substring_dedup.DIFFERENCE_COVER_MOD_7), (9, DifferenceCover(3, (0, 1)))],
)
def test_substring_dedup_matches_brute_force(spark, no_broadcasts, window, cover):
    random_texts = [random_text(i, 10 + 3 * i, ["a", "b"]) for i in range(40)]
    rows = with_edge_case_rows(
        [
            *random_texts[::-1],
            "a " * 50_000,
            "a\t" * 20,
            random_text("long", 20_000),
            random_text("long", 15_000),
        ]
    )
    deduped_df = remove_repeated_passages(documents(spark, rows), window, cover)
    assert _outcome(deduped_df) == _brute_force_substring_dedup(rows, window)


def test_detects_full_window_at_every_alignment_and_ignores_shorter_matches(spark):
    texts = [
        f"{random_text((case, side), case[side])} {random_text(case, case[2])}"
        for case in product(range(7), range(7), (12, 13))
        for side in (0, 1)
    ]
    rows = list(enumerate(texts))
    actual = _outcome(remove_repeated_passages(documents(spark, rows)))
    assert actual == _brute_force_substring_dedup(rows, 13)
    assert Counter(n_removed for _, _, n_removed, _ in actual) == {13: 49, 0: 147}


def test_preserves_line_breaks_in_remaining_text(spark):
    passage = random_text("shared", 20)
    rows = [(1, passage), (2, f"First line\n{passage}\nlast  line"), (3, None)]
    deduped_df = remove_repeated_passages(documents(spark, rows))
    actual = {row.doc_id: (row.text, row.removed_spans) for row in deduped_df.collect()}
    assert actual == {
        1: (passage, []),
        2: ("First line\nlast  line", [(2, 22)]),
        3: (None, []),
    }


def test_hot_key_is_routed_to_its_primary_lane_once_per_batch():
    routed_indices, lanes = substring_dedup._route_occurrences(
        np.zeros(1000, substring_dedup.DIGEST_DTYPE), np.arange(1000)[::-1], 10_007
    )
    assert routed_indices[lanes == 0].tolist() == [999]
    assert set(routed_indices[lanes != 0]) == set(range(1000))


def test_rejects_difference_cover_that_could_miss_matches(spark):
    with pytest.raises(ValueError, match="do not cover"):
        DifferenceCover(7, (0, 1, 2))
    with pytest.raises(ValueError, match="period"):
        remove_repeated_passages(documents(spark, []), window=6)
