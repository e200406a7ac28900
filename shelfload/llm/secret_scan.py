"""Detect and redact credentials in text, using a random forest to filter out false positives.

High-recall regex rules also match checksums, identifiers and placeholders. A random forest is trained on
manually labelled findings to identify real secrets. Its features include the candidate's length,
character transitions and dictionary word coverage, the document's path, and the
surrounding words. Scanning takes a single pass with no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfload.llm.corpus import (
    approx_top_rows,
    bounded_sample,
    from_internal_schema,
    to_internal_schema,
    internal_column_name,
)
from shelfload.llm.forest import RandomForest, train_random_forest
from shelfload.llm.tasks import with_batch_udf_columns, with_row_udf_columns
from shelfload.llm.words import document_frequencies

# Patterns for candidate secrets; group 1 captures the value. Earlier rules take precedence when matches overlap.
# An assigned URL is not matched as a whole, since that would hide the tokens inside it from the classifier.
DETECTION_RULES = {
    "private_key": re.compile(
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s+([A-Za-z0-9+/=][A-Za-z0-9+/=\s]{15,})"
    ),
    "url_password": re.compile(r"://[^\s:/@]*+:([^\s/@]{4,}+)@"),
    "assigned_value": re.compile(
        r"""[:=][ \t]*+["']?(?!//|--|[a-z0-9+]++://)(?=([^\s"'`,;=][^\s"'`,;]*+))"""
        # Do not consume the value's last character, which may be the next separator, as in "db: pin: 1234".
        r"""[^\s"'`,;]*(?=[^\s"'`,;])"""
    ),
    "long_token": re.compile(r"([A-Za-z0-9+/_-]{20,}+={0,2})"),
}
CONTEXT_CHARACTERS = 48
WORDS_BEFORE, WORDS_AFTER = 3, 2
MAX_CONTEXT_WORDS = 200
DICTIONARY_WORD_LENGTHS = range(4, 17)

FINDING_SCHEMA = (
    "start int, end int, rule string, value string, before string, after string"
)
SECRETS_SCHEMA = "array<struct<start: int, end: int, rule: string, score: double>>"

# Matches sequences of letters, also splitting at camelCase boundaries.
_IDENTIFIER_PART_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[^\W\d_][^\W\d_A-Z]*")
# A single character assigned to a one-letter name, as in "x = 1", is treated as a formula rather than a secret.
_ONE_LETTER_ASSIGNMENT_PATTERN = re.compile(r"(?<!\S)[A-Za-z][ \t]*=[ \t]*\Z")
_CHAR_CLASSES = ("lower", "upper", "digit", "other")


class Finding(NamedTuple):
    start: int
    end: int
    rule: str
    value: str
    before: str
    after: str


def _match_rules(text: str) -> list[Finding]:
    findings, matched_mask = [], bytearray(len(text))
    for rule, pattern in DETECTION_RULES.items():
        for match in pattern.finditer(text):
            value, (start, end) = match[1], match.span(1)
            # Measure from the start of the match, so that padding cannot push the key name out of the context window.
            before = text[max(match.start() - CONTEXT_CHARACTERS, 0) : start]
            after = text[end : end + CONTEXT_CHARACTERS]
            is_long_word = (
                rule == "long_token" and value.isalpha() and value[1:].islower()
            )
            is_formula = len(value) == 1 and _ONE_LETTER_ASSIGNMENT_PATTERN.search(
                before
            )
            if not is_long_word and not is_formula and not any(matched_mask[start:end]):
                matched_mask[start:end] = b"\1" * len(value)
                findings.append(Finding(start, end, rule, value, before, after))
    return sorted(findings)


def _classify_char(character: str) -> str:
    class_matches = (
        character.islower(),
        character.isupper(),
        character.isdigit(),
        True,
    )
    return _CHAR_CLASSES[class_matches.index(True)]


def _extract_char_features(value: str) -> list[float]:
    """Return the length, entropy, and relative frequencies of character classes and character transitions."""
    length = max(len(value), 1)
    classes = list(map(_classify_char, value))
    entropy = -sum(
        count / length * math.log2(count / length) for count in Counter(value).values()
    )
    transitions = Counter(pairwise(classes))
    deltas = Counter(ord(b) - ord(a) for a, b in pairwise(value))
    counts = [
        *map(classes.count, _CHAR_CLASSES),
        *(transitions[pair] for pair in product(_CHAR_CLASSES, _CHAR_CLASSES)),
        deltas[0],
        deltas[1],
    ]
    return [len(value), entropy, *(count / length for count in counts)]


def _extract_context_words(before: str, after: str, path: str) -> set[str]:
    words_by_source = {
        "before": _IDENTIFIER_PART_PATTERN.findall(before)[-WORDS_BEFORE:],
        "after": _IDENTIFIER_PART_PATTERN.findall(after)[:WORDS_AFTER],
        "path": _IDENTIFIER_PART_PATTERN.findall(path),
    }
    return {
        f"{source} {word.lower()}"
        for source, words in words_by_source.items()
        for word in words
    }


@dataclass(frozen=True)
class FeatureExtractor:
    """Converts (value, before, after, path) candidates into numeric feature vectors."""

    dictionary: frozenset[str]
    context_words: tuple[str, ...]

    def coverage(self, value: str) -> float:
        """Return the fraction of characters covered by a dictionary word."""
        lowered, covered = value.lower(), set()
        for start, length in product(range(len(lowered)), DICTIONARY_WORD_LENGTHS):
            if (
                start + length <= len(lowered)
                and lowered[start : start + length] in self.dictionary
            ):
                covered.update(range(start, start + length))
        return len(covered) / max(len(lowered), 1)

    def _row(self, value: str, before: str, after: str, path: str) -> list[float]:
        context = _extract_context_words(before, after, path)
        is_quoted = before.endswith(("'", '"'))
        return [
            *_extract_char_features(value),
            self.coverage(value),
            is_quoted,
            *(word in context for word in self.context_words),
        ]

    def matrix(self, candidates: Iterable[Sequence[str]]) -> np.ndarray:
        row_dtype = np.dtype((np.float32, len(self._row("", "", "", ""))))
        return np.fromiter(
            (self._row(*candidate) for candidate in candidates), row_dtype
        )


@dataclass(frozen=True)
class SecretFilter:
    features: FeatureExtractor
    forest: RandomForest


def build_corpus_dictionary(docs: DataFrame, max_words: int = 50_000) -> frozenset[str]:
    """Build a dictionary in the corpus's own languages from up to ``max_words`` top words by document frequency."""
    min_length = DICTIONARY_WORD_LENGTHS[0]
    max_length = DICTIONARY_WORD_LENGTHS[-1]
    words_df = document_frequencies(to_internal_schema(docs)).where(
        F.col("word").rlike(rf"^\p{{L}}{{{min_length},{max_length}}}$")
    )
    return frozenset(
        row.word
        for row in approx_top_rows(
            words_df.where(F.col("n_docs") > 1), "n_docs", max_words
        ).collect()
    )


def _path(docs: DataFrame, column_name: str | None) -> Column:
    return (
        F.coalesce(
            F.col(internal_column_name(docs, column_name)).cast("string"), F.lit("")
        )
        if column_name
        else F.lit("")
    )


def _decode_utf8(text: bytes | None) -> str:
    return (text or b"").decode(errors="replace")


def find_candidates(docs: DataFrame, path_column: str | None = None) -> DataFrame:
    """Return one (doc_id, path, start, end, rule, value, before, after) row to label per ``DETECTION_RULES`` match.

    ``path_column`` names the column with each document's source path. Offsets are zero-based code point
    positions with an exclusive end. A null text has no candidates, and duplicate rows yield duplicate candidates.
    """
    corpus_df = to_internal_schema(docs).select(
        "doc_id", _path(docs, path_column).alias("path"), F.col("text").cast("binary")
    )
    output_schema = f"found array<struct<{FINDING_SCHEMA}>>"
    findings_df = with_row_udf_columns(
        corpus_df,
        lambda text: (_match_rules(_decode_utf8(text)),),
        output_schema,
        F.col("text"),
    )
    return findings_df.select("doc_id", "path", F.inline("found"))


def train_secret_filter(
    findings_df: DataFrame,
    dictionary: Iterable[str],
    max_findings: int = 10_000,
    n_trees: int = 48,
    seed: int = 0,
) -> SecretFilter:
    """Train a filter on ``find_candidates`` rows labelled with a boolean ``is_secret`` column.

    The forest is trained on a hash-based sample of at most ``max_findings`` rows. Rows with a null label are
    dropped, null strings are treated as empty, and findings are deduplicated. Without any labelled findings
    there are no known false positives, so the filter classifies every candidate as a secret.
    """
    input_names = ("value", "before", "after", "path")
    input_columns = [
        F.coalesce(F.col(name), F.lit("")).alias(name) for name in input_names
    ]
    labelled_df = (
        findings_df.select(*input_columns, F.col("is_secret").cast("boolean"))
        .dropna()
        .distinct()
    )
    rows = sorted(
        bounded_sample(
            labelled_df, F.struct(*input_names), labelled_df.count(), max_findings
        ).collect()
    )
    rows = rows or [("", "", "", "", True)]
    word_counts = Counter(
        word for row in rows for word in sorted(_extract_context_words(*row[1:4]))
    )
    extractor = FeatureExtractor(
        frozenset(dictionary),
        tuple(word for word, _ in word_counts.most_common(MAX_CONTEXT_WORDS)),
    )
    features = extractor.matrix(row[:4] for row in rows)
    labels = np.array([row[4] for row in rows])
    return SecretFilter(
        extractor,
        train_random_forest(findings_df.sparkSession, features, labels, n_trees, seed),
    )


def _redact_batch(
    texts: list[bytes | None],
    paths: list[str],
    model: SecretFilter,
    threshold: float,
    mask: str,
) -> Iterable:
    findings_per_text = [_match_rules(_decode_utf8(text)) for text in texts]
    candidates = (
        (*finding[3:], path)
        for findings, path in zip(findings_per_text, paths)
        for finding in findings
    )
    scores = iter(model.forest.predict(model.features.matrix(candidates)).tolist())
    for text, findings in zip(texts, findings_per_text):
        secrets = [
            (*finding[:3], score)
            for finding, score in zip(findings, scores)
            if score >= threshold
        ]
        if secrets:
            decoded, boundaries = _decode_utf8(text), [
                0,
                *(offset for secret in secrets for offset in secret[:2]),
                None,
            ]
            text = mask.join(
                decoded[start:end]
                for start, end in zip(boundaries[::2], boundaries[1::2])
            ).encode()
        yield text, len(findings), secrets


def redact_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path_column: str | None = None,
    threshold: float = 0.5,
    mask: str = "<SECRET>",
) -> DataFrame:
    """Replace each candidate in ``text`` that the model scores at or above ``threshold`` with ``mask``.

    Adds ``n_candidates`` and ``secrets``, an array of (start, end, rule, score) with code point offsets into the
    original text. Secret values are not returned. ``path_column`` names the column with each document's source
    path; a null path is treated as empty. A null text stays null. Rows are scanned independently.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def scan_batch(texts: pa.Array, paths: pa.Array) -> Iterable:
        return zip(
            *_redact_batch(
                texts.to_pylist(),
                paths.to_pylist(),
                model_broadcast.value,
                threshold,
                mask,
            )
        )

    output_schema = f"redacted binary, n_candidates bigint, secrets {SECRETS_SCHEMA}"
    scanned_df = with_batch_udf_columns(
        to_internal_schema(docs),
        scan_batch,
        output_schema,
        F.col("text").cast("binary"),
        _path(docs, path_column),
    )
    return from_internal_schema(
        scanned_df.withColumn("text", F.col("redacted").cast("string")),
        docs,
        "n_candidates",
        "secrets",
    )
