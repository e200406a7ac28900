"""Deduplicate boilerplate lines across documents, such as menus, footers and licence notices.

Only line hashes are shuffled. They are range-partitioned and sorted by hash, document and position,
so a single pass over a partition sees the retained occurrence before its duplicates. The results are
joined back to the documents as compressed bitmaps.
"""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict
from collections.abc import Iterable
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfload.llm.corpus import (
    DOCUMENT_KEY,
    join_on_document_key,
    from_internal_schema,
    to_internal_schema,
)
from shelfload.llm.tasks import with_row_udf_columns, flat_map_batches, iter_batch_rows
from shelfload.sources.scratch import materialize


def _hash_lines(batch: pa.RecordBatch, min_length: int, min_documents: int) -> Iterable:
    """Return the columns (line_hash, doc_id, variant, n_lines, positions), with one row per document and line key.

    To avoid partition skew from common lines, a key's hash is emitted only for its ``min_documents`` largest
    IDs in the batch. The other occurrences are known duplicates, listed in a null-hash row that every document has.
    """
    occurrences_by_hash = defaultdict(dict)
    known_duplicates = {}
    for doc_id, variant, text in iter_batch_rows(batch, *DOCUMENT_KEY, "text"):
        lines = text.lower().split(b"\n")
        if (doc_key := (doc_id, variant, len(lines))) in known_duplicates:
            continue
        known_duplicates[doc_key] = []
        for position, line_key in enumerate(
            map(bytes.strip, lines if doc_id is not None else [])
        ):
            if (
                len(line_key) >= 4 * min_length
                or len(line_key.decode(errors="replace")) >= min_length
            ):
                occurrences_by_hash[xxhash.xxh3_128_digest(line_key)].setdefault(
                    doc_key, []
                ).append(position)
    rows = []
    for line_hash, positions_by_doc in occurrences_by_hash.items():
        min_emitted_id = heapq.nlargest(
            min_documents, {doc_key[0] for doc_key in positions_by_doc}
        )[-1]
        for doc_key, positions in positions_by_doc.items():
            if doc_key[0] >= min_emitted_id:
                rows.append((line_hash, *doc_key, positions))
            else:
                known_duplicates[doc_key] += positions
    return zip(
        *rows,
        *[
            (None, *doc_key, positions)
            for doc_key, positions in known_duplicates.items()
        ],
    )


def _pack_bitmap(dropped: list[int], n_lines: int) -> tuple[int, bytes]:
    keep = np.ones(n_lines, bool)
    keep[dropped] = False
    return n_lines - int(keep.sum()), zlib.compress(np.packbits(keep).tobytes())


def unpack_bitmap(keep: bytes, n_lines: int) -> np.ndarray:
    """Decompress a bitmap into a boolean mask of the lines to keep."""
    return np.unpackbits(
        np.frombuffer(zlib.decompress(keep), np.uint8), count=n_lines
    ).astype(bool)


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return bitmaps of lines to keep: one (doc_id, variant, n_lines, n_dropped, keep) row per distinct ID and text.

    ``variant`` is a hash of the text. ``keep`` is a zlib-compressed bitmap with one bit per line, most
    significant bit first.

    Texts are split on line feeds; a null or empty text is one empty line. A line's deduplication key is the
    line with ASCII whitespace trimmed and A-Z lowercased. A key of at least ``min_length`` code points that
    appears in at least ``min_documents`` doc_ids is kept only in the largest doc_id, with all its occurrences
    there. Rows with the same doc_id count as one document. Rows with a null doc_id are ignored and keep all lines.
    """
    hashes_df = flat_map_batches(
        to_internal_schema(docs).select(*DOCUMENT_KEY, "text"),
        partial(_hash_lines, min_length=min_length, min_documents=min_documents),
        "line_hash binary, doc_id bigint, variant bigint, n_lines bigint, positions array<int>",
    )
    # Range partitioning samples its input first. Materialize it to avoid hashing the lines twice.
    hashes_df = materialize(hashes_df)
    sort_order = [F.desc("doc_id"), F.asc("position")]
    line_window = Window.partitionBy("line_hash")
    duplicates_df = (
        hashes_df.where(F.col("line_hash").isNotNull())
        .withColumn("position", F.col("positions")[0])
        .repartitionByRange("line_hash")
        .sortWithinPartitions("line_hash", *sort_order)
        .withColumn("keeper", F.first("doc_id").over(line_window.orderBy(*sort_order)))
        .withColumn(
            "opens_document",
            ~F.lag("doc_id")
            .over(line_window.orderBy(*sort_order))
            .eqNullSafe(F.col("doc_id")),
        )
        .withColumn("n_documents", F.count_if("opens_document").over(line_window))
        .where(
            (F.col("n_documents") >= min_documents)
            & (F.col("doc_id") != F.col("keeper"))
        )
    )
    dropped_positions_df = (
        duplicates_df.select(hashes_df.columns)
        .union(hashes_df.where(F.col("line_hash").isNull()))
        .groupBy(*DOCUMENT_KEY, "n_lines")
        .agg(F.flatten(F.collect_set("positions")).alias("dropped"))
    )
    bitmaps_df = with_row_udf_columns(
        dropped_positions_df,
        _pack_bitmap,
        "n_dropped bigint, keep binary",
        F.col("dropped"),
        F.col("n_lines"),
    )
    return bitmaps_df.drop("dropped")


def _filter_lines(text: bytes | None, keep: bytes | None) -> tuple[bytes | None, int]:
    if keep is None:
        return text, (text or b"").count(b"\n") + 1
    lines = (text or b"").split(b"\n")
    return text and b"\n".join(compress(lines, unpack_bitmap(keep, len(lines)))), len(
        lines
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    """Filter each document's ``text`` by its bitmap, adding ``n_lines`` (before filtering) and ``n_dropped``.

    A null text stays null, and a text with every line dropped becomes empty. A text without a bitmap is unchanged.
    """
    changes_df = materialize(
        bitmaps_df.where(F.col("n_dropped") > 0).select(
            *DOCUMENT_KEY, "n_dropped", "keep"
        )
    )
    joined_df = join_on_document_key(to_internal_schema(docs), changes_df)
    filtered_df = with_row_udf_columns(
        joined_df,
        _filter_lines,
        "kept binary, n_lines bigint",
        F.col("text").cast("binary"),
        F.col("keep"),
    )
    filtered_df = filtered_df.withColumns(
        {"text": F.col("kept").cast("string"), "n_dropped": F.zeroifnull("n_dropped")}
    )
    return from_internal_schema(filtered_df, docs, "n_lines", "n_dropped")


def drop_common_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Deduplicate lines across documents by applying the bitmaps from ``build_keep_bitmaps``."""
    return apply_keep_bitmaps(docs, build_keep_bitmaps(docs, min_length, min_documents))
