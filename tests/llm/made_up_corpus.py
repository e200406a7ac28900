"""Small synthetic test corpora that cover common operator edge cases."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession

from shelfload.operators.frames import create_local_df

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two Words",
    "ÉCOLE école İ \N{KELVIN SIGN} ΟΔΟΣ.Σ",
    "no\xa0break\x1cand\x85other\N{EM SPACE}spaces",
    "nul\0byte 📘 図書館",
]


def random_text(
    seed: object, n_words: int, vocabulary: Sequence[str] | None = None
) -> str:
    """Generate random words from a seed. A small vocabulary makes repeated n-grams likely."""
    rng = random.Random(str(seed))
    if vocabulary:
        return " ".join(rng.choices(vocabulary, k=n_words))
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def with_edge_case_rows(texts: Iterable[str | None]) -> list[Document]:
    """Assign random ids to the texts and edge cases, then add a duplicate row, a duplicate id and two null-id rows."""
    texts = [*texts, *EDGE_CASE_TEXTS]
    rows = list(zip(random.Random(0).sample(range(-(2**61), 2**61), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (rows[1][0], rows[2][1]),
        (None, rows[0][1]),
        (None, rows[3][1]),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Document], n_partitions: int = 3
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(
        n_partitions
    )
