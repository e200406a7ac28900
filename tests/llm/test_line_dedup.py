from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from shelfload.llm import line_dedup
from tests.llm.made_up_corpus import (
    Document,
    documents,
    random_text,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal

FOOTER = "All rights reserved by nobody"


def _brute_force_line_dedup(rows: list[Document]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n") if doc_id is not None else []:
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id: int | None, line: str) -> bool:
        return (
            doc_id is None
            or len(normalize(line)) < 20
            or len(doc_ids_by_line[normalize(line)]) < 3
            or doc_id == max(doc_ids_by_line[normalize(line)])
        )

    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        expected.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return expected


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_line_dedup_matches_brute_force(spark, no_broadcasts, n_partitions):
    rng = random.Random(0)
    edge_cases = [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "x" * 19,
        f" \t{FOOTER.upper()}\r",
        f"{FOOTER}\xa0",
        FOOTER,
        "",
    ]
    line_pool = [*edge_cases * 3, *[random_text(i, 6) for i in range(120)]]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 9))) for _ in range(70)]
    rows = with_edge_case_rows([*texts, FOOTER, f"{FOOTER}\n" * 30_000])
    assert_rows_equal(
        line_dedup.drop_common_lines(documents(spark, rows, n_partitions)),
        *_brute_force_line_dedup(rows),
    )


def test_duplicate_rows_do_not_increase_document_frequency(spark):
    rows = [(1, FOOTER), (1, FOOTER), (1, f"{FOOTER}\n"), (2, FOOTER)]
    assert_rows_equal(
        line_dedup.drop_common_lines(documents(spark, rows)).select("doc_id", "text"),
        *rows,
    )


def test_bitmaps_are_compact_and_contain_no_text(spark):
    rows = [
        (1, f"own\n{FOOTER}" + "\nown" * 50_000),
        (2, FOOTER),
        (3, f"{FOOTER}\n{FOOTER}"),
    ]
    bitmaps = {
        row.doc_id: row
        for row in line_dedup.build_keep_bitmaps(documents(spark, rows)).collect()
    }
    keep_masks = {
        doc_id: line_dedup.unpack_bitmap(row.keep, row.n_lines).tolist()
        for doc_id, row in bitmaps.items()
    }
    assert keep_masks == {
        1: [True, False] + [True] * 50_000,
        2: [False],
        3: [True, True],
    }
    assert len(bitmaps[1].keep) < 100


def test_line_in_every_document_emits_three_hashes_per_batch():
    batch = pa.record_batch(
        {"doc_id": range(1000), "variant": [0] * 1000, "text": [FOOTER.encode()] * 1000}
    )
    hashes, doc_ids, *_ = line_dedup._hash_lines(batch, min_length=20, min_documents=3)
    assert [doc_id for line_hash, doc_id in zip(hashes, doc_ids) if line_hash] == [
        997,
        998,
        999,
    ]
