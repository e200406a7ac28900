"""Exact similarity join for texts in the same block with an edit distance of at most two.

Texts are compared only if they share a signature, which every matching pair does. The cost therefore
scales with the number of near matches rather than quadratically with block size. In a large block,
splitting texts into three segments is selective enough for most of them. Texts with a frequent segment
get finer signatures: long ones are grouped by segment, and groups that are still large are split again
on the remaining text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfload.operators.frames import union_all
from shelfload.operators.joins import lookup, materialize_for_broadcast
from shelfload.sources.scratch import materialize, materialize_and_count

MAX_EDITS = 2

# Up to this many distinct texts per group, pairwise comparison is cheaper than computing signatures.
SMALL_BLOCK = 16
# A segment shared by at most this many texts of the same block and length needs no finer signature.
MAX_TEXTS_PER_THIRD = 64
# The number of deletion signatures is quadratic in text length, so longer texts use segments.
MAX_DELETION_LENGTH = 64
# Rows with the same text are paired in shards of about this size.
ROWS_PER_SHARD = 256


def _deletion_signatures(text: Column) -> Column:
    """Hash every variant of ``text`` with up to two characters deleted. Texts within two edits share a variant."""
    length = F.length(text)

    def hash_variant(first: Column, second: Column) -> Column:
        parts = (
            F.left(text, first - 1),
            F.substr(text, first + 1, second - first - 1),
            F.substr(text, second + 1),
        )
        return F.xxhash64(F.concat(*parts))

    # Positions past the end of the text delete nothing.
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), length + 1),
            lambda first: F.transform(
                F.sequence(first + 1, length + 2),
                lambda second: hash_variant(first, second),
            ),
        )
    )


def _common_prefix_length(a: Column, b: Column) -> Column:
    char_matches = F.zip_with(
        F.split(a, ""), F.split(b, ""), lambda char_a, char_b: char_a.eqNullSafe(char_b)
    )
    return F.least(
        F.nullifzero(F.array_position(char_matches, False)).cast("int") - 1, F.length(a)
    )


def _prune_candidate_groups(rows: DataFrame) -> DataFrame:
    """Keep the rows of groups that can contain a match, adding ``n_texts`` and the min and max length of ``rest``.

    In large groups, the common prefix and suffix are stripped, which preserves edit distances.
    """
    remainder = F.col("rest")
    length = F.length("rest")
    n_texts = F.col("n_texts")
    group_stats = rows.groupBy("group").agg(
        F.count("*").alias("n_texts"),
        F.bool_or("in_place").alias("in_place"),
        F.min(length).alias("shortest"),
        F.max(length).alias("longest"),
        F.array(
            F.min(remainder),
            F.max(remainder),
            F.min(F.reverse(remainder)),
            F.max(F.reverse(remainder)),
        ).alias("extremes"),
    )
    prefix_len, suffix_len = (
        _common_prefix_length(F.col("extremes")[i], F.col("extremes")[i + 1])
        for i in (0, 2)
    )
    trim_lengths = {
        "n_leading": prefix_len,
        "n_shared": F.least(prefix_len + suffix_len, F.col("shortest")),
    }
    group_stats = group_stats.where((n_texts > 1) & F.col("in_place")).withColumns(
        {
            name: F.when(n_texts > SMALL_BLOCK, n_chars).otherwise(0)
            for name, n_chars in trim_lengths.items()
        }
    )
    return lookup(
        rows, group_stats.drop("in_place", "extremes"), "group", "inner"
    ).select(
        "block",
        "text",
        "id",
        "group",
        n_texts,
        F.substr(remainder, F.col("n_leading") + 1, length - F.col("n_shared")).alias(
            "rest"
        ),
        *[
            (F.col(name) - F.col("n_shared")).alias(name)
            for name in ("shortest", "longest")
        ],
    )


def _regroup_by_segment(rows: DataFrame) -> DataFrame:
    """Regroup each row by every substring that could be a segment of a match, removing that substring from ``rest``.

    Two edits leave at least one of the shorter text's three ``in_place`` segments intact and shift it by at
    most two positions. Removing it from both texts does not increase their edit distance.
    """
    remainder = F.col("rest")
    size = F.col("size")
    start = F.col("start")
    n_segments = MAX_EDITS + 1
    length = F.length(remainder)
    has_similar_lengths = F.col("longest") - F.col("shortest") <= MAX_EDITS
    match_lengths = F.when(has_similar_lengths, F.array("shortest")).otherwise(
        F.sequence(length - MAX_EDITS, length)
    )
    segment_sizes = F.transform(
        match_lengths,
        lambda match_length: F.floor(match_length / n_segments).cast("int"),
    )
    return (
        rows.withColumn("size", F.explode(F.array_distinct(segment_sizes)))
        .withColumn("segment", F.explode(F.lit(list(range(n_segments)))))
        .withColumn("shift", F.explode(F.lit(list(range(-MAX_EDITS, MAX_EDITS + 1)))))
        .withColumn("start", F.col("segment") * size + 1 + F.col("shift"))
        .where(start.between(1, length - size + 1))
        .select(
            "block",
            "text",
            "id",
            F.xxhash64("group", "segment", F.substr(remainder, start, size)).alias(
                "group"
            ),
            F.concat(
                F.left(remainder, start - 1), F.substr(remainder, start + size)
            ).alias("rest"),
            (F.col("shift") == 0).alias("in_place"),
        )
    )


def _signed(texts: DataFrame) -> DataFrame:
    """Explode each text into one row per signature."""
    remainder = F.col("rest")
    group = F.col("group")
    is_large_group = F.col("n_texts") > SMALL_BLOCK
    is_short = F.length(remainder) <= MAX_DELETION_LENGTH
    is_long = F.length(remainder) > MAX_DELETION_LENGTH - MAX_EDITS
    df = texts.withColumns(
        {"group": F.xxhash64("block"), "rest": F.col("text"), "in_place": F.lit(True)}
    )
    levels = []
    while True:
        df, n_to_split = materialize_and_count(
            _prune_candidate_groups(df), is_large_group & is_long
        )
        levels.append(df.where(~is_large_group | is_short))
        if not n_to_split:
            break
        df = materialize(_regroup_by_segment(df.where(is_large_group & is_long)))
    signatures = F.when(
        is_large_group, F.array_distinct(_deletion_signatures(remainder))
    ).otherwise(F.array(group))
    exploded = union_all(levels).withColumn("signature", F.explode(signatures))
    return exploded.select(
        "block", "text", "id", F.xxhash64(group, "signature").alias("signature")
    )


def _explode_segments(texts: DataFrame, is_probe: bool) -> DataFrame:
    """Emit a row per segment or, if ``is_probe``, per substring that could be a segment of a matching text.

    Probes cover matches of equal or shorter length. At least one of a match's three segments is intact, with
    no more edits on either side than there are segments on that side (Li et al., Pass-Join, 2011). This
    leaves twelve substrings, including the text's own three segments.
    """
    n_segments = MAX_EDITS + 1

    def hash_segment(length_diff: int, segment: int, shift: int) -> Column:
        length = F.col("length") - length_diff
        start, end = (
            (length * boundary / n_segments).cast("int")
            for boundary in (segment, segment + 1)
        )
        return F.xxhash64(
            "block_hash",
            length,
            F.lit(segment),
            F.substr("text", start + shift + 1, end - start),
        )

    signatures = [
        hash_segment(length_diff, segment, shift)
        for length_diff in range(MAX_EDITS + 1)
        for segment in range(n_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= MAX_EDITS - segment
        and (is_probe or length_diff == shift == 0)
    ]
    df = texts.withColumns(
        {"length": F.length("text"), "block_hash": F.xxhash64("block")}
    )
    return df.select(
        "block", "text", "id", F.explode(F.array(*signatures)).alias("signature")
    )


def _join_on_signatures(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return (a, b, distance) for similar texts that share a signature, with ``a`` first by length and then by text."""
    left = left.withColumnsRenamed({"text": "text_a", "id": "a"})
    right = right.withColumnsRenamed({"text": "text_b", "id": "b"})
    length_diff = F.length("text_b") - F.length("text_a")
    is_ordered = (length_diff > 0) | (
        (length_diff == 0) & (F.col("text_a") < F.col("text_b"))
    )
    # Force a sort-merge join: Spark underestimates the size of the exploded signatures and might broadcast them.
    candidates = left.join(right.hint("merge"), ["signature", "block"]).where(
        is_ordered
    )
    distances = candidates.select(
        "a", "b", F.levenshtein("text_a", "text_b", MAX_EDITS).alias("distance")
    )
    return distances.where(F.col("distance") >= 0)


def find_similar_texts(texts: DataFrame) -> DataFrame:
    """Return (a, b, distance) for similar pairs among distinct (block, text) rows, each identified by an ``id``."""
    is_large_block = F.col("count") > SMALL_BLOCK
    hashed = texts.withColumn("group", F.xxhash64("block"))
    block_sizes = materialize_for_broadcast(
        hashed.groupBy("group").count().where(F.col("count") > 1)
    )
    df, n_large_block_rows = materialize_and_count(
        lookup(hashed, block_sizes, "group", "inner"), is_large_block
    )
    matches = []
    remaining = df.where(~is_large_block).select("block", "text", "id")
    if n_large_block_rows:
        segments, probes = (
            _explode_segments(df.where(is_large_block), is_probe)
            for is_probe in (False, True)
        )
        hot_signatures = materialize(
            segments.groupBy("signature")
            .count()
            .where(F.col("count") > MAX_TEXTS_PER_THIRD)
        )
        matches.append(
            _join_on_signatures(
                *[
                    lookup(side, hot_signatures, "signature", "left_anti")
                    for side in (segments, probes)
                ]
            )
        )
        remaining = remaining.union(
            lookup(probes, hot_signatures, "signature", "left_semi")
            .drop("signature")
            .distinct()
        )
    signatures = _signed(remaining)
    return union_all([*matches, _join_on_signatures(signatures, signatures)]).distinct()


def _expand_to_row_pairs(pairs: DataFrame, grouped_rows: DataFrame) -> DataFrame:
    """Expand pairs of groups (a, b, distance) to pairs of their rows (id, group), one pair of shards at a time."""
    shard = F.pmod(F.xxhash64("id"), F.col("group.n_shards")).alias("shard")
    sharded = materialize(grouped_rows.select("group.name", shard, "id"))
    for side in ("a", "b"):
        exploded = pairs.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.col(f"{side}.n_shards") - 1))
        )
        expanded = (
            exploded.withColumn("name", F.col(f"{side}.name"))
            .drop(side)
            .repartition("name", "shard")
        )
        pairs = (
            expanded.join(sharded, ["name", "shard"])
            .withColumnRenamed("id", side)
            .drop("name", "shard")
        )
    expanded = pairs.where((F.col("distance") > 0) | (F.col("a") < F.col("b")))
    return expanded.select(
        F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"), "distance"
    )


def find_similar_pairs(rows: DataFrame) -> DataFrame:
    """Return (id_a, id_b, distance) for rows (id, block, text) in the same block whose texts are within two edits.

    IDs must be unique, and id_a is the smaller of each pair. Rows with a null block or text are dropped.
    Identical texts are compared once as a group, and groups are expanded back to rows at the end.
    """
    rows = materialize(rows.dropna(subset=["block", "text"]))
    group = F.struct(
        F.min("id").alias("name"),
        F.ceil(F.count("*") / ROWS_PER_SHARD).alias("n_shards"),
    )
    texts = materialize(
        rows.groupBy("block", "text").agg(
            group.alias("group"), F.count("*").alias("n_rows")
        )
    )
    exact_matches = (
        texts.where(F.col("n_rows") > 1)
        .select("group", "group", F.lit(0))
        .toDF("a", "b", "distance")
    )
    pairs = find_similar_texts(
        texts.select("block", "text", F.col("group").alias("id"))
    ).unionByName(exact_matches)
    return _expand_to_row_pairs(pairs, lookup(rows, texts, ["block", "text"], "inner"))
