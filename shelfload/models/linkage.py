"""Unsupervised record linkage: estimate the probability that two member records are the same person.

Implements the Fellegi-Sunter (1969) model, which describes a pair by the agreement level of each field.
The u probabilities (non-matches) are estimated from random pairs, and the m probabilities (matches)
by expectation-maximisation. Both need only the counts of a small number of agreement patterns.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfload.concurrency import map_concurrently
from shelfload.functions.text import words
from shelfload.lending.people import MATCH_FIELDS, normalize_member_fields
from shelfload.models.arithmetic import logistic
from shelfload.operators.frames import Tables, union_all
from shelfload.operators.joins import lookup
from shelfload.operators.similarity import MAX_EDITS, find_similar_pairs
from shelfload.sources.scratch import materialize

# Comparison levels for each field, weakest agreement first. A missing value has no level.
COMPARISON_LEVELS = {
    "name": ("different", "shared_word", "close", "equal"),
    "address": ("different", "close", "equal"),
    "joined": ("different", "equal"),
    "card": ("different", "equal"),
}
# A pair is scored if, for any rule, the first field matches exactly and the second is within edit distance 2.
BLOCKING_RULES = (
    ("card", "card"),
    ("address", "name"),
    ("joined", "name"),
    ("name", "address"),
    ("joined_and_address", "joined"),
)
EM_ITERATIONS = 50
PSEUDO_COUNT = 0.5

AgreementPattern = tuple[str | None, ...]


@dataclass(frozen=True)
class LinkageModel:
    """The prior log odds that a random pair matches, and the match weight of each field's comparison levels."""

    prior: float
    weights: Mapping[str, Mapping[str, float]]

    def log_odds(self) -> Column:
        """Return the match log odds for rows with a level column for each field in ``COMPARISON_LEVELS``."""
        field_weights = [
            F.coalesce(
                *[
                    F.when(F.col(field) == level, weight)
                    for level, weight in weights.items()
                ],
                F.lit(0.0),
            )
            for field, weights in self.weights.items()
        ]
        return sum(field_weights, F.lit(self.prior))

    def probability(self, pattern: AgreementPattern) -> float:
        log_odds = self.prior + sum(
            self.weights[field][level]
            for field, level in zip(COMPARISON_LEVELS, pattern)
            if level
        )
        return 1 / (1 + math.exp(-log_odds))


def _estimate_level_probabilities(
    pattern_counts: Mapping[AgreementPattern, float],
) -> dict[str, dict[str, float]]:
    probabilities = {}
    for index, (field, levels) in enumerate(COMPARISON_LEVELS.items()):
        counts = {
            level: PSEUDO_COUNT
            + math.fsum(
                n for pattern, n in pattern_counts.items() if pattern[index] == level
            )
            for level in levels
        }
        probabilities[field] = {
            level: count / sum(counts.values()) for level, count in counts.items()
        }
    return probabilities


def fit_linkage(
    candidate_counts: Mapping[AgreementPattern, int],
    random_counts: Mapping[AgreementPattern, int],
    n_records: int,
) -> LinkageModel:
    """Fit the model to the agreement pattern counts of candidate pairs and random pairs."""
    u_probabilities = _estimate_level_probabilities(random_counts)
    n_pairs = math.comb(n_records, 2)
    match_counts: Mapping[AgreementPattern, float] = {
        pattern: n
        for pattern, n in candidate_counts.items()
        if pattern.count("equal") > 1
    }
    for _ in range(EM_ITERATIONS):
        n_matches = math.fsum(match_counts.values())
        model = LinkageModel(
            prior=math.log(
                (n_matches + PSEUDO_COUNT) / (n_pairs - n_matches + PSEUDO_COUNT)
            ),
            weights={
                field: {
                    level: math.log(m / u_probabilities[field][level])
                    for level, m in m_probabilities.items()
                }
                for field, m_probabilities in _estimate_level_probabilities(
                    match_counts
                ).items()
            },
        )
        match_counts = {
            pattern: n * model.probability(pattern)
            for pattern, n in candidate_counts.items()
        }
    return model


def _generate_candidate_pairs(records: DataFrame) -> DataFrame:
    """Return the surrogate keys (a, b) of all pairs that satisfy one of the ``BLOCKING_RULES``.

    Whether a pair qualifies does not depend on any other record.
    """
    rules = [
        F.struct(
            F.lit(index).alias("rule"),
            F.col(exact_field).alias("equal"),
            F.col(fuzzy_field).alias("text"),
        )
        for index, (exact_field, fuzzy_field) in enumerate(BLOCKING_RULES)
    ]
    keyed = records.withColumn(
        "joined_and_address", F.concat("joined", F.lit(" "), "address")
    )
    exploded = keyed.select("number", F.inline(F.array(*rules))).dropna()
    row_id = F.col("number") * len(rules) + F.col("rule")
    blocked = exploded.select(
        row_id.alias("id"), F.concat_ws(" ", "equal", "rule").alias("block"), "text"
    )
    return (
        find_similar_pairs(blocked)
        .selectExpr(*[f"id_{side} div {len(rules)} AS {side}" for side in ("a", "b")])
        .distinct()
    )


def _sample_random_pairs(records: DataFrame, n_records: int) -> DataFrame:
    """Sample pseudo-random pairs (a, b) by hashing records into buckets and taking two from each bucket."""
    sort_key = F.xxhash64("record", F.lit("ticket"))
    buckets = records.groupBy(F.pmod(F.xxhash64("record"), F.lit(n_records // 2 + 1)))
    pairs = buckets.agg(
        F.min_by("number", sort_key).alias("a"), F.max_by("number", sort_key).alias("b")
    )
    return pairs.where(F.col("a") != F.col("b")).select("a", "b")


def _compare_pairs(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Resolve surrogate key pairs to record keys, smaller first, and compute each field's comparison level."""

    def compare_field(field: str) -> Column:
        a = F.col("details_a")[field]
        b = F.col("details_b")[field]
        conditions = {
            "equal": a == b,
            "close": F.levenshtein(a, b, MAX_EDITS) >= 0,
            "shared_word": F.arrays_overlap(words(a), words(b)),
            "different": a != b,
        }
        return F.coalesce(
            *[
                F.when(conditions[level], level)
                for level in reversed(COMPARISON_LEVELS[field])
            ]
        ).alias(field)

    joined = pairs = materialize(pairs)
    for side in ("a", "b"):
        record_fields = records.select(
            "number", F.struct("record", *COMPARISON_LEVELS).alias(f"details_{side}")
        )
        joined = lookup(joined, record_fields, {side: "number"}, "inner", like=pairs)
    record_keys = "details_a.record", "details_b.record"
    return materialize(
        joined.select(
            F.least(*record_keys).alias("a"),
            F.greatest(*record_keys).alias("b"),
            *map(compare_field, COMPARISON_LEVELS),
        )
    )


def _count_patterns(comparisons: DataFrame) -> dict[AgreementPattern, int]:
    """Count pairs per agreement pattern. Collects at most 180 rows, regardless of the number of pairs."""
    return {
        tuple(row[:-1]): row[-1]
        for row in comparisons.groupBy(*COMPARISON_LEVELS).count().collect()
    }


def _prepare_records(export: str, members: DataFrame) -> DataFrame:
    record_key = F.struct(
        F.lit(export).alias("export"), F.col("member_id").alias("member")
    )
    return normalize_member_fields(members).select(
        record_key.alias("record"), F.col("member_id").alias("card"), *MATCH_FIELDS
    )


def link_members(exports: Tables) -> DataFrame:
    """Score candidate pairs of member records within and across the named exports.

    Each pair includes its comparison levels, log odds and ``match_probability``.
    """
    records = union_all(
        _prepare_records(export, members) for export, members in exports.items()
    )
    # Integer surrogate keys are much cheaper to group, sort and join than strings.
    # They are materialized once, and no result depends on their values.
    records = materialize(records.withColumn("number", F.monotonically_increasing_id()))
    n_records = records.count()
    pair_sets = [
        _generate_candidate_pairs(records),
        _sample_random_pairs(records, n_records),
    ]
    candidate_pairs, random_pairs = map_concurrently(
        records.sparkSession, partial(_compare_pairs, records), pair_sets
    )
    model = fit_linkage(
        _count_patterns(candidate_pairs), _count_patterns(random_pairs), n_records
    )
    return candidate_pairs.select(
        *[
            F.col(side)[part].alias(f"{part}_{side}")
            for side in ("a", "b")
            for part in ("export", "member")
        ],
        *[F.col(field).alias(f"{field}_agreement") for field in COMPARISON_LEVELS],
        F.round(model.log_odds(), 4).alias("match_log_odds"),
        F.round(logistic(model.log_odds()), 6).alias("match_probability"),
    )
