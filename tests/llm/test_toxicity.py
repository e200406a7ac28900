"""The toxic words in these tests, and the texts that contain them, are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfload.llm import queries, toxicity
from shelfload.operators.frames import create_local_df
from shelfload.sources.parquet import read_table
from tests.llm.made_up_corpus import documents, random_text, with_edge_case_rows
from tests.support import assert_rows_equal, row_multiset

NON_TOXIC_WORDS = random_text("polite", 300).split()
TOXIC_WORDS = ["snarfle", "Grobnik,", "ZORPHEAD!", "“blörgish”"]


def _make_text(doc_id: int) -> str:
    return f"{random_text(doc_id, 60, NON_TOXIC_WORDS)} {random_text(doc_id, 3 * (doc_id % 5 == 0), TOXIC_WORDS)}"


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    """Train on a corpus where a fifth of the documents are toxic and only a third of those are labelled."""
    docs_df = documents(
        spark,
        [
            *[(doc_id, _make_text(doc_id)) for doc_id in range(900)],
            (None, None),
            (0, _make_text(0)),
        ],
    )
    positives_df = create_local_df(
        spark, zip([*range(0, 900, 15), 0, None, 10**9]), "doc_id bigint"
    )
    return toxicity.train_toxicity(
        docs_df, positives_df, prior=0.2, max_positives=50, max_unlabelled=600
    )


def test_classifies_unseen_texts_despite_mostly_unlabelled_positives(spark, model):
    rows = [(doc_id, _make_text(doc_id)) for doc_id in range(1000, 1200)]
    assert_rows_equal(
        toxicity.drop_toxic(documents(spark, rows), model),
        *[row for row in rows if row[0] % 5],
    )


def test_scores_full_text_and_gives_edge_cases_low_scores(spark, model):
    toxic_suffix_text = f"{random_text('long', 50_000, NON_TOXIC_WORDS)} {random_text('end', 200, TOXIC_WORDS)}"
    rows = with_edge_case_rows(
        [
            random_text("long", 50_000, NON_TOXIC_WORDS),
            _make_text(1),
            _make_text(2),
            toxic_suffix_text,
        ]
    )
    scored_rows = toxicity.score_toxicity(documents(spark, rows), model).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        (
            0.7 < row.toxicity <= 1
            if row.text == toxic_suffix_text
            else 0 <= row.toxicity < 0.2
        )
        for row in scored_rows
    )


def test_max_terms_keeps_most_informative_terms(spark):
    toxic_rows = [(doc_id, f"zog {'bah' * (doc_id < 10)}") for doc_id in range(40)]
    docs_df = documents(
        spark, [*toxic_rows, *[(doc_id, "hi") for doc_id in range(40, 400)]]
    )
    large_model, small_model = (
        toxicity.train_toxicity(
            docs_df, docs_df.where("doc_id < 40"), 0.1, max_terms=limit
        )
        for limit in (2, 1)
    )
    assert (set(large_model.weights), set(small_model.weights)) == (
        {"zog ", "bah "},
        {"zog "},
    )


def test_training_uses_all_unlabelled_documents_regardless_of_collect_limit(spark):
    texts = (
        ["zog"] * 30
        + ["zog bah"] * 10
        + [f"bah{' hi' * n_repeats}" for n_repeats in range(6)]
        + ["hi"] * 354
    )
    docs_df = documents(spark, enumerate(texts))
    model = toxicity.train_toxicity(
        docs_df, docs_df.where("doc_id < 40"), 0.1, max_unlabelled=5
    )

    vocabulary = toxicity.Vocabulary(["bah ", "zog "])
    features = [vocabulary.features(text.encode()) for text in texts[:40] + texts]
    sparse_entries = [
        (row, term, np.float32(value))
        for row, vector in enumerate(features)
        for term, value in zip(*vector)
    ]
    weights, bias = toxicity.fit_non_negative_risk(
        *map(np.array, zip(*sparse_entries)), np.arange(440) < 40, 2, 0.1
    )
    assert [model.weights.get(term, 0) for term in vocabulary.numbers] == pytest.approx(
        weights
    )
    assert model.bias == pytest.approx(bias)


def test_non_toxic_class_risk_stays_non_negative():
    # Each positive has a unique term, so a model could memorise them all and drive the non-toxic risk to minus the prior.
    indices = np.arange(20)
    is_positive = np.arange(220) < 20
    weights, bias = toxicity.fit_non_negative_risk(
        indices, indices, np.ones(20), is_positive, 20, prior=0.3
    )
    assert (
        toxicity._sigmoid(bias) - 0.3 * toxicity._sigmoid(weights + bias).mean() > -0.03
    )


def test_scores_near_zero_without_positive_labels(spark):
    docs_df = documents(spark, [(1, _make_text(0))])
    for labels in ([], [(1, 0), (2, None)]):
        model = toxicity.train_from_labels(
            docs_df, create_local_df(spark, labels, "doc_id bigint, toxic int")
        )
        assert toxicity.score_toxicity(docs_df, model).first().toxicity < 0.001


def test_meets_recall_and_precision_thresholds_on_held_out_samples(spark, samples):
    data_dir = str(samples / "sf0.1")
    held_out_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    confusion_matrix = row_multiset(
        held_out_df.join(read_table(spark, data_dir, "labels"), "doc_id").select(
            "toxic", "predicted"
        )
    )
    assert confusion_matrix[1, 1] > 0.88 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] > 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_training(spark, samples, tmp_path):
    data_dir = samples / "sf0.01"
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    flipped_label = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    read_table(spark, str(data_dir), "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.build_toxicity_model(
        spark, str(tmp_path)
    ) == queries.build_toxicity_model(spark, str(data_dir))
