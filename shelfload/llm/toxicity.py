"""Train a toxicity classifier from confirmed toxic documents and unlabelled text, without negative examples.

Unlabelled text is a mixture of toxic and clean, so the risk on clean text can be estimated as the risk
on all text minus the class prior times the risk on toxic text. A flexible model drives that estimate
below zero by overfitting; non-negative positive-unlabelled (nnPU) learning corrects this with a gradient
ascent step (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

The model is linear in word and prefix features. Spark counts these over the whole corpus and selects those
significantly overrepresented in the toxic examples. Their weights are fitted against every document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfload.llm.corpus import (
    approx_top_rows,
    bounded_sample,
    sample_by_hash,
    to_utf8_bytes,
    from_internal_schema,
    to_internal_schema,
)
from shelfload.llm.tasks import with_row_udf_columns
from shelfload.llm.words import document_frequencies, tokenize_words
from shelfload.operators.frames import create_local_df
from shelfload.sources.scratch import materialize

# A term is either a word prefix of one of these lengths or a whole word followed by the end-of-word marker.
STEM_LENGTHS = (4, 5, 6, 7)
END_OF_WORD_MARKER = " "
# Feature selection thresholds: a term's log-likelihood ratio and the estimated toxic fraction of its documents.
MIN_EVIDENCE = 6.0
MIN_TOXIC_SHARE = 0.5

N_STEPS = 400
LEARNING_RATE = 0.1
WEIGHT_DECAY = 1e-5

TOXICITY_THRESHOLD = 0.7

ROWS_PER_BLOCK = 10_000
FEATURE_SCHEMA = pa.schema(
    {
        "terms": pa.list_(pa.int32()),
        "values": pa.list_(pa.float32()),
        "count": pa.int64(),
    }
)

ScoreSums = Callable[[np.ndarray], np.ndarray]


class Vocabulary:
    """Maps a model's terms to feature indices and extracts features from text."""

    def __init__(self, terms: list[str]) -> None:
        self.numbers = {term: index for index, term in enumerate(terms)}
        self._openings = {
            term.removesuffix(END_OF_WORD_MARKER)[: STEM_LENGTHS[0]] for term in terms
        }

    def _terms(self, word: str) -> Iterator[int]:
        terms = [
            word + END_OF_WORD_MARKER,
            *(word[:length] for length in STEM_LENGTHS if length <= len(word)),
        ]
        return (self.numbers[term] for term in terms if term in self.numbers)

    def features(self, text: bytes) -> tuple[list[int], list[float]]:
        """Return the term indices and normalised term counts for a text.

        Counts are normalised by the square root of the text length to limit dilution in long texts.
        """
        words = tokenize_words(text)
        prefixes = self._openings
        prefix_length = STEM_LENGTHS[0]
        counts = Counter()
        for word, count in Counter(
            [word for word in words if word[:prefix_length] in prefixes]
        ).items():
            for term in self._terms(word):
                counts[term] += count
        scale = 10 / math.sqrt(len(words) + 10)
        return list(counts), [count * scale for count in counts.values()]


@dataclass(frozen=True)
class ToxicityModel:
    weights: Mapping[str, float]
    bias: float


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class SparseExamples:
    """A sparse feature matrix in COO format (rows, terms, values), with a document count for each row."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> SparseExamples:
        terms, values, counts = (table[name] for name in FEATURE_SCHEMA.names)
        columns = (
            pc.list_parent_indices(terms),
            pc.list_flatten(terms),
            pc.list_flatten(values),
            counts,
        )
        return cls(*[column.to_numpy() for column in columns])

    def score_sums(self, parameters: np.ndarray) -> np.ndarray:
        """Sum scores and their gradients over all documents.

        Returns [*weight gradients, bias gradient, score sum, document count].
        """
        margins = np.bincount(
            self.rows, parameters[self.terms] * self.values, len(self.counts)
        )
        scores = _sigmoid(margins + parameters[-1])
        margin_grads = self.counts * scores * (1 - scores)
        weight_grads = np.bincount(
            self.terms, margin_grads[self.rows] * self.values, len(parameters) - 1
        )
        return np.append(
            weight_grads,
            [margin_grads.sum(), (self.counts * scores).sum(), self.counts.sum()],
        )


def fit_non_negative_risk(
    rows: np.ndarray,
    terms: np.ndarray,
    values: np.ndarray,
    is_positive: np.ndarray,
    n_terms: int,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Run ``minimise_risk`` on one COO matrix (rows, terms, values), treating non-positive examples as unlabelled."""
    positive, unlabelled = (
        SparseExamples(rows, terms, values, mask)
        for mask in (is_positive, ~is_positive)
    )
    return minimise_risk(positive.score_sums, unlabelled.score_sums, n_terms, prior)


def minimise_risk(
    positive: ScoreSums, unlabelled: ScoreSums, n_terms: int, prior: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the non-negative risk under sigmoid loss, using full-batch Adam.

    ``positive`` and ``unlabelled`` compute ``SparseExamples.score_sums`` for their respective examples.
    Weights are constrained to be non-negative so that benign words cannot offset toxic ones.
    """
    parameters = np.append(np.zeros(n_terms), math.log(prior / (1 - prior)))
    moment1 = np.zeros_like(parameters)
    moment2 = np.zeros_like(parameters)
    for step in range(1, N_STEPS + 1):
        positive_stats, unlabelled_stats = (
            sums[:-1] / max(sums[-1], 1)
            for sums in (positive(parameters), unlabelled(parameters))
        )
        negative_stats = unlabelled_stats - prior * positive_stats
        is_overfitting = negative_stats[-1] < 0
        gradient = (
            -negative_stats
            if is_overfitting
            else negative_stats - prior * positive_stats
        )[:-1]
        gradient[:-1] += WEIGHT_DECAY * parameters[:-1]
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        parameters -= (
            LEARNING_RATE
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _select_discriminative_terms(
    corpus: DataFrame, prior: float, confirmed_rate: float, max_terms: int
) -> list[str]:
    """Return the terms that are significantly overrepresented in confirmed toxic documents."""
    word = F.col("word")
    n_docs = F.col("n_docs")
    n_marked = F.col("n_marked")
    stems = [
        F.when(F.length(word) >= length, F.left(word, F.lit(length)))
        for length in STEM_LENGTHS
    ]
    terms = F.array_compact(F.array(F.concat(word, F.lit(END_OF_WORD_MARKER)), *stems))

    def llr_component(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(F.try_divide(count, n_docs * expected_rate))
        ).otherwise(0)

    significant_terms = (
        document_frequencies(corpus, F.col("confirmed"))
        .select(F.explode(terms).alias("term"), n_docs, n_marked)
        .groupBy("term")
        .agg(F.sum(n_docs).alias("n_docs"), F.sum(n_marked).alias("n_marked"))
        .where(prior * n_marked >= MIN_TOXIC_SHARE * confirmed_rate * n_docs)
        .withColumn(
            "evidence",
            llr_component(n_marked, confirmed_rate)
            + llr_component(n_docs - n_marked, 1 - confirmed_rate),
        )
        .where(F.col("evidence") >= MIN_EVIDENCE)
    )
    return sorted(
        row.term
        for row in approx_top_rows(significant_terms, "evidence", max_terms).collect()
    )


def _build_feature_rows(texts: DataFrame, terms: list[str]) -> DataFrame:
    """Return (confirmed, terms, values, count) for each distinct label and feature vector.

    Texts with no vocabulary terms collapse into one row per label.
    """
    broadcast_vocabulary = texts.sparkSession.sparkContext.broadcast(Vocabulary(terms))

    def extract_features(text: bytes) -> tuple[list[int], list[float]]:
        term_values = sorted(zip(*broadcast_vocabulary.value.features(text)))
        return [term for term, _ in term_values], [value for _, value in term_values]

    features = with_row_udf_columns(
        texts,
        extract_features,
        "terms array<int>, values array<float>",
        to_utf8_bytes("text"),
    )
    return materialize(features.groupBy("confirmed", "terms", "values").count())


def _collect_examples(features: DataFrame) -> SparseExamples:
    return SparseExamples.from_table(
        features.withColumn("order", F.xxhash64("terms", "values"))
        .toArrow()
        .sort_by("order")
    )


def _iter_example_blocks(features: Iterator[Row]) -> Iterator[SparseExamples]:
    for rows in batched(features, ROWS_PER_BLOCK):
        yield SparseExamples.from_table(
            pa.Table.from_pylist([row.asDict() for row in rows], FEATURE_SCHEMA)
        )


@contextmanager
def _score_sums_context(features: DataFrame, max_collected: int) -> Iterator[ScoreSums]:
    """Yield a function that computes score sums over all feature rows.

    Inputs of up to ``max_collected`` rows are collected to the driver. Larger inputs are persisted on the
    executors, and each call runs a Spark job.
    """
    n_rows = features.count()
    if n_rows <= max_collected:
        yield _collect_examples(features).score_sums
        return
    n_partitions = min(
        math.ceil(n_rows / max(max_collected, 1)),
        features.sparkSession.sparkContext.defaultParallelism,
    )
    sorted_features = features.repartition(
        n_partitions, "terms", "values"
    ).sortWithinPartitions("terms", "values")
    blocks = sorted_features.rdd.mapPartitions(_iter_example_blocks).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        yield lambda parameters: blocks.map(
            lambda block: block.score_sums(parameters)
        ).reduce(np.add)
    finally:
        blocks.unpersist()


def train_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_positives: int = 20_000,
    max_unlabelled: int = 50_000,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Train a model using the documents in ``toxic_ids`` as positives and all documents as unlabelled examples.

    ``prior`` is the estimated fraction of documents that are toxic. Terms are counted over all documents.
    At most ``max_positives`` ids are sampled by hash, and the weights are fitted on their documents
    against all documents. ``max_unlabelled`` only limits driver memory: up to that many distinct feature
    rows are collected, and larger inputs are aggregated on the executors at each step. The model keeps at
    most ``max_terms`` terms, ranked by log-likelihood ratio.

    Null and unknown ids are ignored, and duplicate ids count once. Null text is treated as empty, and duplicate
    document rows each count. With no toxic examples, or a prior of 0 or 1, the model always predicts the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share, from 0 to 1")
    distinct_ids = toxic_ids.select(F.col("doc_id").cast("bigint")).dropna().distinct()
    sampled_ids = bounded_sample(
        distinct_ids, F.col("doc_id"), distinct_ids.count(), max_positives
    ).collect()
    confirmed = create_local_df(
        docs.sparkSession,
        [(row.doc_id, True) for row in sampled_ids],
        "doc_id bigint, confirmed boolean",
    )
    corpus = (
        to_internal_schema(docs)
        .select("doc_id", "variant", "text")
        .join(F.broadcast(confirmed), "doc_id", "left")
    )
    n_docs, n_confirmed = corpus.agg(F.count("*"), F.count("confirmed")).first()
    if not n_confirmed or prior in (0, 1):
        return ToxicityModel({}, math.log((prior + 1e-9) / (1 - prior + 1e-9)))

    terms = _select_discriminative_terms(corpus, prior, n_confirmed / n_docs, max_terms)
    document_key = F.struct("doc_id", "variant")
    positives = sample_by_hash(
        corpus.where("confirmed"), document_key, n_confirmed, max_positives
    )
    features = _build_feature_rows(
        positives.union(corpus.withColumn("confirmed", F.lit(False))), terms
    )
    positive_examples = _collect_examples(
        features.where("confirmed").limit(max_positives)
    )
    with _score_sums_context(
        features.where(~F.col("confirmed")), max_unlabelled
    ) as unlabelled_score_sums:
        weights, bias = minimise_risk(
            positive_examples.score_sums, unlabelled_score_sums, len(terms), prior
        )
    return ToxicityModel(
        {term: weight for term, weight in zip(terms, weights.tolist()) if weight}, bias
    )


def train_from_labels(
    docs: DataFrame, labels: DataFrame, **limits: int
) -> ToxicityModel:
    """Run ``train_toxicity`` using (doc_id, toxic) labels for a random sample of the documents.

    ``toxic`` is 1, 0 or null. Negative labels are used only to estimate the prior, and null labels are
    ignored. A doc_id is positive if any of its labels is 1.
    """
    toxic = F.col("toxic").cast("int")
    return train_toxicity(
        docs,
        labels.where(toxic == 1),
        labels.agg(F.avg(toxic)).first()[0] or 0,
        **limits,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score between 0 and 1 that depends only on the document's text.

    Null or empty text gets the model's lowest score.
    """
    return from_internal_schema(_with_toxicity_score(docs, model), docs, "toxicity")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below ``threshold``, preserving all columns."""
    return from_internal_schema(
        _with_toxicity_score(docs, model).where(F.col("toxicity") < threshold), docs
    )


def _with_toxicity_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (Vocabulary(list(model.weights)), list(model.weights.values()))
    )
    bias = model.bias

    def score_text(text: bytes) -> tuple[float]:
        vocabulary, weights = broadcast_model.value
        return (
            _sigmoid(
                bias
                + sum(
                    weights[term] * value
                    for term, value in zip(*vocabulary.features(text))
                )
            ),
        )

    return with_row_udf_columns(
        to_internal_schema(docs), score_text, "toxicity double", to_utf8_bytes("text")
    )
