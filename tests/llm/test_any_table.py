"""Test that every document operator handles empty input and columns that collide with its internal names."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfload.concurrency import map_concurrently
from shelfload.llm import (
    bpe,
    decontamination,
    fingerprints,
    line_dedup,
    secret_scan,
    sharding,
    simhash,
    toxicity,
)
from shelfload.llm.substring_dedup import remove_repeated_passages
from shelfload.operators.frames import create_local_df
from tests.llm.made_up_corpus import documents, random_text, with_edge_case_rows

INTERNAL_COLUMN_NAMES = """variant marks lane key position kept keep n_words n_removed n_lines n_dropped n_chars fingerprint root
    first copy words start length passage shard slot source ticket place rank piece toxicity confirmed token_ids decoded
    secrets n_candidates redacted carried_0 carried_2 _doc_id _variant _salt a.b""".split()


def _empty_findings(spark):
    return create_local_df(
        spark,
        [],
        "value string, before string, after string, path string, is_secret boolean",
    )


def _benchmark(spark):
    return create_local_df(
        spark, [(1, "two words")], "item_id bigint, text string"
    ).withColumn("words", F.lit(1))


OPERATORS = {
    "passages": remove_repeated_passages,
    "lines": line_dedup.drop_common_lines,
    "groups": simhash.near_duplicate_groups,
    "contamination": lambda docs: decontamination.contamination(
        docs, _benchmark(docs.sparkSession)
    ),
    "shards": partial(sharding.shuffle_into_shards, n_shards=2),
    "fingerprints": fingerprints.add_fingerprints,
    "tokens": lambda docs: bpe.encode_and_decode(docs, bpe.BytePairCodec()),
    "toxicity": lambda docs: toxicity.score_toxicity(
        docs, toxicity.train_toxicity(docs, docs.limit(1), 0.1)
    ),
    "secrets": lambda docs: secret_scan.redact_secrets(
        docs,
        secret_scan.train_secret_filter(
            _empty_findings(docs.sparkSession), [], n_trees=1
        ),
    ),
}


def _assert_accepts_any_schema(spark, operator) -> list[list[str]]:
    """Check the operator and return its input and output columns for the DataFrame with colliding names."""
    base_df = documents(
        spark,
        with_edge_case_rows([random_text(0, 30)] * 3 + [random_text(1, 30)]),
        n_partitions=1,
    )
    colliding_df = base_df.select(
        *[F.lit(None).cast("bigint").alias(name) for name in INTERNAL_COLUMN_NAMES], "*"
    )
    input_dfs = [base_df, colliding_df, colliding_df.limit(0)]
    expected, actual, empty_result = map_concurrently(
        spark, lambda docs: operator(docs).toArrow(), input_dfs
    )
    assert sorted(map(str, actual.select(expected.column_names).to_pylist())) == sorted(
        map(str, expected.to_pylist())
    )
    assert len(set(actual.column_names)) == actual.num_columns
    assert (empty_result.num_rows, empty_result.column_names) == (
        0,
        actual.column_names,
    )
    return [colliding_df.columns, actual.column_names]


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_accepts_any_schema(spark, name):
    _assert_accepts_any_schema(spark, OPERATORS[name])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_accepts_any_schema(spark, sample_dir, name, stage):
    input_cols, output_cols = _assert_accepts_any_schema(
        spark, lambda docs: stage(spark, docs, sample_dir)
    )
    assert output_cols == input_cols or name == "bpe"
