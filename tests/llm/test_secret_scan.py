"""All credentials in these tests are fake, generated from random characters."""

from __future__ import annotations

import random
from string import ascii_letters, digits

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfload.llm import secret_scan
from shelfload.llm.forest import train_random_forest
from shelfload.operators.frames import create_local_df
from tests.llm.made_up_corpus import documents, random_text, with_edge_case_rows
from tests.support import assert_rows_equal

WORDS = "your secret goes here example value change before running local default sample".split()


def _make_snippet(number: int) -> tuple[int, str, str]:
    """Return (doc_id, text, path). Every sixth snippet has a secret; the rest are each benign for exactly one reason."""
    rng = random.Random(number)
    name = rng.choice(["api_key", "authToken", "PASSWORD"])
    path = rng.choice(["app/config.py", "deploy/.env"])
    alphabet = rng.choice([ascii_letters + digits, ascii_letters[:26]])
    value = "".join(rng.choices(alphabet, k=rng.randint(20, 40)))
    match number % 6:
        case 1:
            name = rng.choice(["checksum", "commit_id"])
        case 2:
            path = rng.choice(["tests/data.py", "docs/example.md"])
        case 3:
            value = "".join(rng.choices(WORDS, k=5))
        case 4:
            value = rng.choice("x0A") * len(value)
        case 5:
            value = value[:9]
    return (
        number,
        f'{random_text(number, 8)}\n{name} = "{value}"\n{random_text(-number, 8)}',
        path,
    )


def _make_snippets_df(spark, doc_ids):
    return create_local_df(
        spark, map(_make_snippet, doc_ids), "doc_id bigint, text string, origin string"
    )


@pytest.fixture(scope="module")
def findings(spark):
    candidates_df = secret_scan.find_candidates(
        _make_snippets_df(spark, range(1200)), "origin"
    )
    return candidates_df.withColumn(
        "is_secret", F.when(F.col("doc_id") > 5, F.col("doc_id") % 6 == 0)
    )


@pytest.fixture(scope="module")
def model(findings):
    return secret_scan.train_secret_filter(
        findings, WORDS, max_findings=1000, n_trees=24
    )


def test_filters_each_false_positive_type_from_held_out_findings(spark, model):
    redacted_df = secret_scan.redact_secrets(
        _make_snippets_df(spark, range(6000, 6600)), model, "origin"
    )
    flagged_counts = dict(
        redacted_df.groupBy(F.col("doc_id") % 6).agg(F.sum(F.size("secrets"))).collect()
    )
    assert flagged_counts.pop(0) >= 95 and max(flagged_counts.values()) <= 5


def test_redacts_secret_at_end_of_long_text_and_preserves_other_content(spark, model):
    secret = "q7Vd2LxP9aRt4MzKe8WbN3hYc6"
    prefix = f"📘 {random_text('long', 50_000)}\napi_key = '"
    rows = with_edge_case_rows(
        [f"{prefix}{secret}' end", "x" * 200_000, "=" * 200_000, ":" * 100]
    )
    redacted_df = secret_scan.redact_secrets(
        documents(spark, rows).withColumn("path", F.lit("deploy/.env")), model, "path"
    )
    expected = [
        (doc_id, text and text.replace(secret, "<SECRET>")) for doc_id, text in rows
    ]
    assert_rows_equal(redacted_df.select("doc_id", "text"), *expected)
    spans_df = redacted_df.select(F.inline("secrets")).select("start", "end").distinct()
    assert_rows_equal(spans_df, (len(prefix), len(prefix) + len(secret)))


def test_each_rule_finds_its_candidates(spark):
    expected = {
        "postgres://app:made-up-pass@db.example.org/x": (
            "url_password",
            "made-up-pass",
        ),
        '{"pin": "madeUp123"}': ("assigned_value", "madeUp123"),
        "see madeUp0123456789madeUp here": ("long_token", "madeUp0123456789madeUp"),
        "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cCBm\nb3I=-----END": (
            "private_key",
            "bWFkZSB1cCBm\nb3I=",
        ),
    }
    benign_texts = [
        "Donaudampfschifffahrtsgesellschaft",
        "see https://example.org/a",
        "a = 1",
    ]
    candidates_df = secret_scan.find_candidates(
        documents(spark, enumerate([*expected, *benign_texts]))
    )
    assert_rows_equal(candidates_df.select("rule", "value"), *expected.values())


def test_assigned_values_are_candidates_regardless_of_length_or_padding(spark):
    expected = {
        f"password:{' ' * 12}Tr0ub4dor&3": ["Tr0ub4dor&3"],
        "password =\t \t'madeUp123'": ["madeUp123"],
        "password=hunter2": ["hunter2"],
        "pin: 7": ["7"],
        'db: pw: madeUp123 env: key="madeUp456"': [
            "pw:",
            "madeUp123",
            "key=",
            "madeUp456",
        ],
    }
    candidates_df = secret_scan.find_candidates(
        documents(spark, enumerate(expected))
    ).select("doc_id", "value")
    assert_rows_equal(
        candidates_df,
        *[
            (doc_id, value)
            for doc_id, values in enumerate(expected.values())
            for value in values
        ],
    )


def test_candidate_context_includes_key_name_despite_long_padding(spark):
    prefix = "password:" + " " * 100
    assert_rows_equal(
        secret_scan.find_candidates(documents(spark, [(1, f"{prefix}madeUp")])).select(
            "before"
        ),
        (prefix,),
    )


def test_flags_every_candidate_when_trained_without_labels(spark, findings):
    model = secret_scan.train_secret_filter(findings.limit(0), [], n_trees=2)
    assert_rows_equal(
        secret_scan.redact_secrets(_make_snippets_df(spark, range(6)), model).select(
            F.size("secrets")
        ),
        *[(1,)] * 6,
    )


def test_corpus_dictionary_contains_most_frequent_words(spark):
    rows = enumerate(
        ["Often, seldom: the x1234", "often seldom the x1234", "often once", None]
    )
    docs_df = documents(spark, rows)
    assert secret_scan.build_corpus_dictionary(docs_df) == {"often", "seldom"}
    assert secret_scan.build_corpus_dictionary(docs_df, max_words=1) == {"often"}


def test_random_forest_learns_xor_feature_interaction(spark):
    features = np.random.default_rng(0).random((2000, 4), np.float32)
    labels = (features[:, 0] > 0.5) ^ (features[:, 1] > 0.5)
    forest = train_random_forest(
        spark, features[:1500], labels[:1500], n_trees=16, seed=0
    )
    assert np.mean((forest.predict(features[1500:]) > 0.5) == labels[1500:]) > 0.95


def test_credentials_in_urls_are_separate_candidates(spark):
    token = "q7Zk2Vx9Lm4Rt8Bn3Wc6Yh1D"
    texts = [
        f"cache = redis://:{token}@host.example",
        f"https://{'user.' * 20}:{token}.{token * 10}@host.example",
        f'feed = "https://host.example/news?key={token}"',
    ]
    candidates_df = secret_scan.find_candidates(
        documents(spark, list(enumerate(texts)))
    ).select("doc_id", "rule", "value")
    expected = [
        (0, "url_password", token),
        (1, "url_password", f"{token}.{token * 10}"),
        (2, "assigned_value", token),
    ]
    assert sorted(candidates_df.collect()) == expected
