"""Remove passages that also occur in an earlier document, using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted into
the set by a common offset smaller than the period. Two identical windows therefore always contain a
shorter word n-gram, an anchor, that starts at a cover position in both documents (Burkhardt and
Kärkkäinen, "Fast Lightweight Suffix Array Construction and Checking", 2003).

1. Hash anchors at the cover positions only, and keep those that occur in multiple documents.
2. Expand each shared anchor to the full windows that contain it, and hash only those windows.
3. Remove each window that also occurs in an earlier document.

There is no pairwise comparison: each occurrence is checked against the min and max doc_id for its hash.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfload.llm.corpus import (
    DOCUMENT_KEY,
    join_on_document_key,
    from_internal_schema,
    to_internal_schema,
)
from shelfload.llm.tasks import with_row_udf_columns, flat_map_batches, iter_batch_rows
from shelfload.operators.frames import get_shuffle_partitions
from shelfload.sources.scratch import freeing_shuffles, materialize

# 128-bit n-gram digest: ``route`` selects the shuffle partition, and the other fields are compared within it.
# Anchors are compared without ``check``, because a false positive only costs a few extra window hashes.
DIGEST_DTYPE = np.dtype([("route", "<u4"), ("key", "<i4"), ("check", "<i8")])
ANCHOR_KEY = {"key": "int"}
WINDOW_KEY = {"key": "int", "check": "bigint"}
# Location of an n-gram. Its position is encoded as a page (nearly always 0, so it compresses well) and an offset.
POSITION_FIELDS = {
    "doc_id": "bigint",
    "variant": "int",
    "page": "smallint",
    "on_page": "smallint",
}
PAGE_WORDS = 1 << 15

_IS_WORD_BYTE = np.array([not bytes([value]).isspace() for value in range(256)])


@dataclass(frozen=True)
class DifferenceCover:
    period: int
    residues: tuple[int, ...]

    def __post_init__(self) -> None:
        if (
            len({(a - b) % self.period for a in self.residues for b in self.residues})
            != self.period
        ):
            raise ValueError(
                f"the differences of {self.residues} do not cover all residues modulo {self.period}"
            )

    def positions(self, end: int) -> np.ndarray:
        """Return the cover positions below ``end``."""
        positions = np.add.outer(
            np.arange(0, end, self.period), np.mod(self.residues, self.period)
        ).ravel()
        return positions[positions < end]


DIFFERENCE_COVER_MOD_7 = DifferenceCover(7, (0, 1, 3))


def _anchor_starts(
    cover: DifferenceCover, n_starts: int, _: Sequence[int]
) -> np.ndarray:
    return cover.positions(n_starts)


def _window_starts(
    cover: DifferenceCover, n_starts: int, anchors: Sequence[int]
) -> np.ndarray:
    starts = np.unique(np.subtract.outer(anchors, np.arange(cover.period)))
    return starts[(starts >= 0) & (starts < n_starts)]


def _route_occurrences(
    digests: np.ndarray, doc_ids: np.ndarray, n_lanes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return occurrence indices and their target partition ids, salting shared n-grams to avoid skew.

    For each n-gram, only the document with the smallest doc_id in the batch goes to the unsalted partition.
    The others go to a salted partition with a copy of that document's occurrences, which is enough to
    identify them as duplicates.
    """
    order = np.lexsort((doc_ids, digests["check"]))
    sorted_digests = digests[order]
    sorted_ids = doc_ids[order]
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = sorted_digests[1:] != sorted_digests[:-1]
    group_ids = np.cumsum(is_group_start) - 1
    first_id = sorted_ids[is_group_start][group_ids]
    is_first = sorted_ids == first_id
    is_shared = np.bincount(group_ids, weights=~is_first)[group_ids] > 0
    route_hashes = sorted_digests["route"].astype(np.int64)
    salt = xxhash.xxh32_intdigest(doc_ids.tobytes())
    partition_ids = (
        np.concatenate([route_hashes[is_first], route_hashes[is_shared] + salt])
        % n_lanes
    )
    return np.concatenate([order[is_first], order[is_shared]]), partition_ids


def _hash_ngrams(
    batch: pa.RecordBatch,
    starts_of: Callable[..., np.ndarray],
    length: int,
    key: Sequence[str],
    n_lanes: int,
) -> list:
    """Hash a batch's n-grams into one row per target partition, with an array for each key and position field."""
    digest_buffer, starts_by_doc = bytearray(), {}
    for doc_id, variant, text, marks in iter_batch_rows(
        batch, *DOCUMENT_KEY, "text", "marks"
    ):
        if (doc_id, variant) not in starts_by_doc:
            words = text.split()
            starts = starts_by_doc[doc_id, variant] = starts_of(
                len(words) - length + 1, marks
            )
            digest_buffer += b"".join(
                [
                    xxhash.xxh3_128_digest(b" ".join(words[i : i + length]))
                    for i in starts.tolist()
                ]
            )
    digests = np.frombuffer(digest_buffer, DIGEST_DTYPE)
    doc_ids, variants = np.repeat(
        np.array(list(starts_by_doc), np.int64),
        list(map(len, starts_by_doc.values())),
        axis=0,
    ).T
    positions = np.concatenate(list(starts_by_doc.values()))
    indices, partition_ids = _route_occurrences(digests, doc_ids, n_lanes)
    indices = indices[np.argsort(partition_ids * len(digests) + indices)]
    unique_partition_ids, counts = np.unique(partition_ids, return_counts=True)
    offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
    columns = [
        *(digests[field] for field in key),
        doc_ids,
        variants,
        *np.divmod(positions, PAGE_WORDS),
    ]
    return [
        unique_partition_ids,
        *(pa.ListArray.from_arrays(offsets, values[indices]) for values in columns),
    ]


def _mark_ngrams(
    corpus: DataFrame,
    starts_of: Callable[..., np.ndarray],
    length: int,
    key: dict[str, str],
    condition: Column,
) -> DataFrame:
    """Return ``marks`` per document: the start positions of the n-grams that satisfy ``condition``.

    ``condition`` can reference first_id and last_id, the n-gram's min and max doc_id within the partition.
    """
    n_partitions = get_shuffle_partitions(corpus.sparkSession)
    fields = key | POSITION_FIELDS
    # Packing occurrences into arrays halves the shuffle size compared with one row each. Partition assignment
    # depends on which texts share a batch, so sort the input to keep it deterministic across task retries.
    packed = flat_map_batches(
        corpus.select(*DOCUMENT_KEY, "text", "marks").sortWithinPartitions(
            *DOCUMENT_KEY
        ),
        partial(
            _hash_ngrams,
            starts_of=starts_of,
            length=length,
            key=list(key),
            n_lanes=n_partitions,
        ),
        ", ".join(
            [
                "lane int",
                *(f"`{name}` array<{data_type}>" for name, data_type in fields.items()),
            ]
        ),
    )
    window_spec = Window.partitionBy(*key, "lane")
    return (
        packed.repartitionById(n_partitions, F.col("lane"))
        .select("lane", F.inline(F.arrays_zip(*fields)))
        .withColumns(
            {
                "first_id": F.min("doc_id").over(window_spec),
                "last_id": F.max("doc_id").over(window_spec),
            }
        )
        .where(condition)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.collect_set(F.col("page") * PAGE_WORDS + F.col("on_page")).alias("marks")
        )
    )


def _remove_marked_windows(
    text: bytes | None, marks: list[int] | None, window: int
) -> tuple:
    """Remove the windows starting at ``marks`` and return (cleaned text, n_words, n_removed, removed word spans)."""
    in_word = _IS_WORD_BYTE[np.frombuffer(text or b"", np.uint8)]
    word_starts = np.flatnonzero(np.diff(in_word, prepend=False) & in_word)
    if not marks:
        return text, len(word_starts), 0, []
    starts = np.sort(marks)
    gaps = np.flatnonzero(np.diff(starts) > window)
    span_starts = starts[np.append(0, gaps + 1)]
    span_ends = starts[np.append(gaps, -1)] + window
    offsets = np.append(word_starts, len(text))
    cleaned = b"".join(
        text[start:end]
        for start, end in zip(
            [0, *offsets[span_ends]], [*offsets[span_starts], len(text)]
        )
    )
    return (
        cleaned,
        len(word_starts),
        int((span_ends - span_starts).sum()),
        list(zip(span_starts.tolist(), span_ends.tolist())),
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, cover: DifferenceCover = DIFFERENCE_COVER_MOD_7
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller doc_id.

    Words are split on ASCII whitespace and matched against the original input without normalisation.
    Removed words are dropped from ``text`` with their trailing whitespace. Adds ``n_words`` (before removal),
    ``n_removed`` and ``removed_spans``, which holds zero-based, end-exclusive (start, end) word offsets.

    Null text stays null and, like empty text, has zero words. Repeats within a document are kept, and
    rows with the same doc_id are not deduplicated against each other. Rows with a null doc_id are left
    unchanged and do not affect other rows.
    """
    anchor_length = window - cover.period + 1
    if anchor_length < 1:
        raise ValueError(
            f"a window of {window} words needs a cover whose period is no longer than that"
        )
    # Shrink variant to 32 bits: it is shuffled with every occurrence and only has to distinguish texts within a doc_id.
    corpus = to_internal_schema(docs).withColumn("variant", F.hash("variant"))
    first_id = F.col("first_id")
    last_id = F.col("last_id")

    docs_with_id = corpus.dropna(subset="doc_id").withColumn(
        "marks", F.lit(None).cast("array<int>")
    )
    anchors = _mark_ngrams(
        docs_with_id,
        partial(_anchor_starts, cover),
        anchor_length,
        ANCHOR_KEY,
        first_id < last_id,
    )
    with freeing_shuffles(docs.sparkSession):
        anchors = materialize(anchors)
    # Both joins read the same corpus columns, so the texts are shuffled only once.
    candidates = join_on_document_key(corpus, anchors, "inner")
    duplicates = _mark_ngrams(
        candidates,
        partial(_window_starts, cover),
        window,
        WINDOW_KEY,
        first_id < F.col("doc_id"),
    )

    cleaned = with_row_udf_columns(
        join_on_document_key(corpus, duplicates),
        partial(_remove_marked_windows, window=window),
        "kept binary, n_words bigint, n_removed bigint, removed_spans array<struct<start: int, end: int>>",
        F.col("text").cast("binary"),
        F.col("marks"),
    )
    deduplicated = cleaned.withColumn("text", F.col("kept").cast("string"))
    return from_internal_schema(
        deduplicated, docs, "n_words", "n_removed", "removed_spans"
    )
