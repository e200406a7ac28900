from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfload.llm import bpe
from shelfload.operators.frames import create_local_df
from tests.llm.made_up_corpus import documents, random_text, with_edge_case_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
EDGE_CASE_TEXTS = [
    "it's THEY'RE we'll 'd ''s",
    "a<|endoftext|> <|endoftext|><|endoftext|>b <|endoftext",
    "  two  spaces \n\n lines\t\r\n ",
    "x²³ ½ ٣٤ 12345678901234567890 e\N{COMBINING ACUTE ACCENT}",
    "a" * 100_000,
    "=" * 777 + " " * 500,
    random_text("long", 20_000),
]


@pytest.fixture(scope="module")
def codec() -> bpe.BytePairCodec:
    return bpe.BytePairCodec()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(TOKENIZER_DIR / bpe.DEFAULT_VOCABULARY))


def _assert_same_tokens(
    codec: bpe.BytePairCodec, reference_tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids = codec.encode(pa.array([text.encode() for text in texts]))
    assert ids.to_pylist() == [
        encoded.ids
        for encoded in reference_tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert codec.decode(ids) == texts


def test_document_encoding_matches_reference_and_round_trips(spark, codec, library):
    rows = with_edge_case_rows(EDGE_CASE_TEXTS)
    docs = documents(spark, rows)
    for result in (
        bpe.encode_and_decode(docs, codec).collect(),
        bpe.decode(bpe.encode(docs, codec), codec).collect(),
    ):
        assert len(result) == len(rows)
        for row in result:
            assert (
                row.token_ids
                == library.encode(row.text or "", add_special_tokens=False).ids
            )
            assert row.decoded == (row.text or "")


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text() | st.text("ab'sl 1\n\x1c\x85\xa0é."))
def test_encoding_arbitrary_text_matches_reference(codec, library, text):
    _assert_same_tokens(codec, library, [text])


def test_cache_eviction_does_not_change_tokens(library, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_REMEMBERED", 50)
    codec = bpe.BytePairCodec()
    _assert_same_tokens(codec, library, [random_text(i % 3, 300) for i in range(6)])
    assert len(codec._merger) <= 50


def test_decoding_arbitrary_ids_matches_reference(spark, codec, library):
    rng = random.Random(0)
    id_lists = [
        rng.choices(range(limit), k=30)
        for limit in (256, 50_257, 60_000)
        for _ in range(20)
    ]
    tokens_df = create_local_df(
        spark, zip([*id_lists, None, [], [None, -1, 64]]), "token_ids array<int>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row.decoded for row in bpe.decode(tokens_df, codec).collect()] == [
        *expected,
        "",
        "",
        "a",
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec(str(TOKENIZER_DIR / "word_bpe_49k.json"))
