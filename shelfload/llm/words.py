"""Word tokenization for the classifiers: lowercase the text and split on whitespace and punctuation."""

from __future__ import annotations

import string
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfload.llm.tasks import flat_map_batches, iter_batch_rows

# Non-ASCII quotation marks, dashes and sentence punctuation that appear adjacent to words.
UNICODE_PUNCTUATION = "¡«»¿–—‘’‚“”„…、。"
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def tokenize_words(text: bytes) -> list[str]:
    normalized = text.translate(_PUNCTUATION_TO_SPACE).decode(errors="replace").lower()
    for char in UNICODE_PUNCTUATION:
        if char in normalized:
            normalized = normalized.replace(char, " ")
    return normalized.split()


def _count_words(batch: pa.RecordBatch) -> tuple[list, ...]:
    doc_counts = Counter()
    marked_doc_counts = Counter()
    for text, is_marked in iter_batch_rows(batch, "text", "marked"):
        words = set(tokenize_words(text))
        doc_counts.update(words)
        if is_marked:
            marked_doc_counts.update(words)
    return (
        list(doc_counts),
        list(doc_counts.values()),
        [marked_doc_counts.get(word, 0) for word in doc_counts],
    )


def document_frequencies(corpus: DataFrame, marked: Column | None = None) -> DataFrame:
    """Return (word, n_docs, n_marked): each word's document frequency overall and where ``marked`` is true."""
    texts = corpus.select(
        "text", (F.lit(False) if marked is None else marked).alias("marked")
    )
    batch_counts = flat_map_batches(
        texts, _count_words, "word string, n_docs bigint, n_marked bigint"
    )
    return batch_counts.groupBy("word").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_marked").alias("n_marked")
    )
