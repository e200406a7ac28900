"""Test the built-in corpus jobs against SQL or Python reference implementations, and the pipeline end to end."""

from __future__ import annotations

import os
import zlib
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfload.llm import bpe, queries, queries_sql, simhash
from shelfload.operators.frames import create_local_df
from shelfload.sources.parquet import read_table
from tests.llm.made_up_corpus import documents, random_text
from tests.support import assert_matches_sql, assert_rows_equal


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY)
    )


@pytest.fixture(scope="module")
def sample_texts(spark, sample_dir) -> dict[int, str]:
    return dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )


@pytest.mark.parametrize(
    "name", ["repeated_passages", "archive_pages", "common_lines", "benchmark_overlap"]
)
def test_job_matches_reference_sql(spark, samples, name):
    data_dir = str(samples / "sf0.01")
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir),
        getattr(queries_sql, name.upper()),
        data_dir,
    )


def test_token_digests_match_reference(spark, sample_dir, sample_texts, library):
    def compute_digests(text: str) -> tuple:
        ids = library.encode(text, add_special_tokens=False).ids
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text)) for doc_id, text in sample_texts.items()
    ]
    assert_rows_equal(queries.token_round_trip(spark, sample_dir), *expected)


def test_sharding_preserves_text(spark, sample_dir, sample_texts):
    encoded = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded.items()
    ]
    assert_rows_equal(
        queries.shuffled_shards(spark, sample_dir).drop("shard", "slot"), *expected
    )


def test_fingerprints_are_formatted_as_unsigned_hex(spark, sample_dir, sample_texts):
    expected = [
        (doc_id, f"{simhash.simhash(text.encode(), 3) % 2**64:016x}")
        for doc_id, text in sample_texts.items()
    ]
    assert_rows_equal(
        queries.simhash_groups(spark, sample_dir).drop("component_id"), *expected
    )


def test_pipeline_applies_every_stage(spark, tmp_path, library):
    # All texts are synthetic, including the toxic word.
    footer = "Every page here ends with this line"
    question = random_text("question", 25)
    clean = {doc_id: random_text(doc_id, 60) for doc_id in range(200)}
    toxic = {
        doc_id: f"{random_text(doc_id, 40)} snarfle snarfle"
        for doc_id in range(900, 940)
    }
    # This document would be the one to keep the footer if it were not filtered out before line deduplication.
    toxic[939] += f"\n{footer}"
    with_footer = {doc_id: f"{clean[doc_id]}\n{footer}" for doc_id in (3, 4, 5)}
    # Document -1 is a duplicate of document 3 only after the footer is removed from both.
    duplicates = {
        -1: f"{clean[3].upper()}\n{footer}\n{footer}\n{footer}",
        300: clean[8],
        301: f" {clean[7]}\n",
    }
    contaminated = {400: f"{random_text('leak', 80)} {question}"}
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in [*clean, *toxic][::2]]
    tables = {
        "documents": documents(
            spark, (clean | toxic | with_footer | duplicates | contaminated).items()
        ),
        "labels": create_local_df(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_local_df(
            spark, [(1, question)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    actual = {
        row.doc_id: library.decode(row.token_ids)
        for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert actual == {doc_id: text for doc_id, text in clean.items() if doc_id != 3} | {
        5: with_footer[5],
        -1: clean[3].upper(),
    }


def test_dropping_lines_updates_n_chars(spark, sample_dir):
    rows = [(doc_id, "é\nThe same long line in all three", 33) for doc_id in range(3)]
    docs = create_local_df(spark, rows, "doc_id bigint, text string, n_chars bigint")
    assert_rows_equal(
        corpus_pipeline.drop_common_lines(spark, docs, sample_dir),
        (0, "é", 1),
        (1, "é", 1),
        rows[2],
    )
