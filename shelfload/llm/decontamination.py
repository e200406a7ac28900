"""Find benchmark passages in training documents with a prefix-filtered set join, using only built-in functions.

Each window of a benchmark item is a set of shingles, ordered by ascending corpus frequency. A document
that contains t of a window's n shingles must contain one of the first n - t + 1 (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). Containment requires all n, so the prefix
to join on is just the rarest shingle. Candidates must pass a document length filter and a positional
filter, and are then verified by comparing the words at that position with the window.

If the benchmark's measured size is within the threshold, it is broadcast and no text is shuffled. Larger
benchmarks use shuffle joins, with salting for skewed shingles and windows.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfload.llm.corpus import (
    DOCUMENT_KEY,
    join_on_document_key,
    from_internal_schema,
    to_internal_schema,
)
from shelfload.operators.frames import prevent_inlining
from shelfload.operators.joins import lookup
from shelfload.sources.scratch import materialize

# A word is a run of ASCII letters, digits and non-ASCII characters. The characters are listed individually
# because Java's regex engine then uses a lookup table, which is several times faster than testing each range.
WORD_PATTERN = rf"[{string.ascii_letters}{string.digits}\P{{ASCII}}]+"
SHINGLE_WORDS = 3

MAX_BROADCAST_BYTES = 64 << 20
# Per-word overhead of a window in a broadcast table, on top of the word's own bytes.
BYTES_PER_WORD = 24


def _tokenize(df: DataFrame, *keep_columns: str) -> DataFrame:
    lowercased = F.translate(
        F.col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase
    )
    words = prevent_inlining(
        F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)
    ).alias("words")
    return (
        df.select(*keep_columns, words)
        .withColumn("n_words", F.size("words"))
        .where(F.col("n_words") > 0)
    )


def _shingle_hash_at(words_column: str, position: Column, width: Column) -> Column:
    return F.xxhash64(
        *[
            F.when(width > offset, F.get(words_column, position + offset))
            for offset in range(SHINGLE_WORDS)
        ]
    )


def _explode_start_positions(n_words: Column, length: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_words - length))


class _BenchmarkWindows:
    """A benchmark's distinct windows. Any number of items may share a window, so item ids are never collected per window."""

    def __init__(
        self, benchmark: DataFrame, length: int, max_broadcast_bytes: int
    ) -> None:
        window_length = F.least(F.col("n_words"), F.lit(length))
        self._in_items = (
            _tokenize(benchmark, "item_id")
            .withColumn(
                "start", _explode_start_positions(F.col("n_words"), window_length)
            )
            .select(
                "item_id",
                F.slice("words", F.col("start") + 1, window_length).alias("passage"),
            )
        )
        self.rows = materialize(self._in_items.select("passage").distinct())
        n_bytes = (
            F.octet_length(F.array_join("passage", ""))
            + F.size("passage") * BYTES_PER_WORD
        )
        widths = F.collect_set(F.least(F.size("passage"), F.lit(SHINGLE_WORDS)))
        total_bytes, self.shingle_widths = self.rows.agg(F.sum(n_bytes), widths).first()
        self.is_small = (total_bytes or 0) <= max_broadcast_bytes

    def meet(self, df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
        """Inner join to ``lookup_df``, which must be derived from the windows, no larger than them, and unique by ``key``."""
        return (
            df.join(F.broadcast(lookup_df), key)
            if self.is_small
            else lookup(df, lookup_df, key, "inner")
        )

    def owners(self, matches: DataFrame) -> DataFrame:
        """Return (passage, item_id) for each benchmark item that contains a matched window."""
        return materialize(
            self.meet(
                self._in_items, matches.select("passage").distinct(), "passage"
            ).distinct()
        )

    def shingles(self) -> DataFrame:
        width = F.least(F.size("passage"), F.lit(SHINGLE_WORDS))
        offsets = self.rows.select(
            "passage",
            _explode_start_positions(F.size("passage"), width).alias("offset"),
        )
        return offsets.withColumn(
            "shingle", _shingle_hash_at("passage", F.col("offset"), width)
        )


def _explode_shingles(tokenized: DataFrame, widths: Sequence[int]) -> DataFrame:
    return (
        tokenized.withColumn("width", F.explode(F.lit(list(widths)).cast("array<int>")))
        .where(F.col("n_words") >= F.col("width"))
        .withColumn(
            "position", _explode_start_positions(F.col("n_words"), F.col("width"))
        )
        .withColumn(
            "shingle", _shingle_hash_at("words", F.col("position"), F.col("width"))
        )
    )


def _build_prefix_index(
    windows: _BenchmarkWindows, corpus_shingles: DataFrame
) -> DataFrame:
    """Index windows by their rarest shingle as (shingle, places), where ``places`` holds (offset, window length) pairs."""
    window_shingles = windows.shingles()
    distinct_shingles = window_shingles.select("shingle").distinct()
    counts = (
        windows.meet(corpus_shingles.select("shingle"), distinct_shingles, "shingle")
        .groupBy("shingle")
        .count()
    )
    sort_key = F.struct(F.zeroifnull("count").alias("count"), "shingle", "offset")
    rarest = (
        lookup(window_shingles, materialize(counts), "shingle")
        .groupBy("passage")
        .agg(F.min(sort_key).alias("rarest"))
    )
    index_entry = F.struct("rarest.offset", F.size("passage").alias("length"))
    # A window cannot match if any of its shingles is missing from the corpus.
    candidate_windows = rarest.where(F.col("rarest.count") > 0)
    return materialize(
        candidate_windows.groupBy("rarest.shingle").agg(
            F.collect_set(index_entry).alias("places")
        )
    )


def _find_window_matches(corpus: DataFrame, windows: _BenchmarkWindows) -> DataFrame:
    """Return (doc_id, variant, start, passage) for each occurrence of a benchmark window in a document."""
    tokenized = _tokenize(corpus, *DOCUMENT_KEY)
    shingles = _explode_shingles(tokenized, windows.shingle_widths)
    start = F.col("start")
    length = F.col("length")
    n_words = F.col("n_words")
    candidates = (
        windows.meet(
            shingles if windows.is_small else shingles.drop("words"),
            _build_prefix_index(windows, shingles),
            "shingle",
        )
        .select("*", F.inline("places"))
        .withColumn("start", F.col("position") - F.col("offset"))
        .where(n_words >= length)
        .where(start.between(0, n_words - length))
    )
    if not windows.is_small:
        # Shuffling the words array with every shingle is too expensive, so join the candidates back to the documents.
        candidates_by_doc = candidates.groupBy(*DOCUMENT_KEY).agg(
            F.collect_set(F.struct(start, length)).alias("places")
        )
        candidates = join_on_document_key(tokenized, candidates_by_doc, "inner").select(
            "*", F.inline("places")
        )
    passages = candidates.select(
        *DOCUMENT_KEY, start, F.slice("words", start + 1, length).alias("passage")
    )
    return materialize(
        windows.meet(materialize(passages), windows.rows.select("passage"), "passage")
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted, with no span nested inside another."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left["end"] < right["start"], F.lit(True))

    run_starts = F.filter(
        spans, lambda span, index: has_gap(F.get(spans, index - 1), span)
    )
    run_ends = F.filter(
        spans, lambda span, index: has_gap(span, F.get(spans, index + 1))
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return (doc_id, n_words, n_hit, hit_spans, item_ids, contaminated) for each row of ``docs``.

    ``benchmark`` has columns (item_id, text). Each item is split into sliding windows of ``window`` words; a
    shorter item is one window, and a null or wordless item has none. Matching ignores ASCII case. A word
    inside any occurrence of a window counts as a hit. ``hit_spans`` holds zero-based, end-exclusive
    (start, end) word offsets, and ``item_ids`` holds the sorted ids of the matched items.

    Null text has no words. Each row is evaluated on its own text, even if its doc_id is null or duplicated.
    A duplicate item_id is listed once; an item with a null id produces hits but is not listed. Other columns
    are not read. The benchmark windows are broadcast only if they fit within ``max_broadcast_bytes``.
    """
    corpus = to_internal_schema(docs)
    windows = _BenchmarkWindows(benchmark, window, max_broadcast_bytes)
    matches = _find_window_matches(corpus, windows)
    hit_positions = F.explode(
        F.sequence("start", F.col("start") + F.size("passage") - 1)
    ).alias("start")
    word_span = F.struct("start", (F.col("start") + 1).alias("end"))
    hits = (
        matches.select(*DOCUMENT_KEY, hit_positions)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set(word_span)).alias("hit"))
        .select(*DOCUMENT_KEY, prevent_inlining(F.col("hit")).alias("hit"))
        .select(
            *DOCUMENT_KEY,
            F.size("hit").alias("n_hit"),
            _merge_spans(F.col("hit")).alias("hit_spans"),
        )
    )
    matched_items = (
        lookup(
            matches.drop("start").distinct(),
            windows.owners(matches),
            "passage",
            "inner",
            like=matches,
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    n_words = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("bigint")
    return join_on_document_key(
        corpus.select(*DOCUMENT_KEY, n_words.alias("n_words")),
        materialize(join_on_document_key(hits, matched_items)),
    ).select(
        "doc_id",
        "n_words",
        F.zeroifnull("n_hit").cast("bigint").alias("n_hit"),
        F.coalesce("hit_spans", F.array()).alias("hit_spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows that ``contamination`` would flag, keeping all input columns."""
    corpus = to_internal_schema(docs)
    matches = _find_window_matches(
        corpus, _BenchmarkWindows(benchmark, window, max_broadcast_bytes)
    )
    return from_internal_schema(
        join_on_document_key(
            corpus, materialize(matches.select(*DOCUMENT_KEY).distinct()), "left_anti"
        ),
        docs,
    )
