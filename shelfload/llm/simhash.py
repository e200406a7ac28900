"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

If fingerprints are split into n blocks and two of them differ in at most d bits, then at least n - d
blocks are equal (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007). Distinct
fingerprints are therefore bucketed by each combination of n - d blocks and compared only within a bucket.
Oversized buckets are split the same way, using the bits that still vary among their members. Each bucket
emits at most one edge per member, which gives the same connected components as emitting every matching pair.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfload.llm.corpus import (
    DOCUMENT_KEY,
    to_utf8_bytes,
    from_internal_schema,
    to_internal_schema,
)
from shelfload.llm.tasks import with_row_udf_columns
from shelfload.operators.frames import get_shuffle_partitions, union_all
from shelfload.operators.graph import connected_components
from shelfload.operators.joins import lookup
from shelfload.sources.scratch import materialize, materialize_and_count

N_BITS = 64
SHINGLE_SEED = 42
# At distance 3, three matching blocks give 31- to 33-bit keys, so buckets stay small even with billions of rows.
MIN_MATCHING_BLOCKS = 3
MAX_BUCKET_SIZE = 256


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[islice(words, i, None) for i in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, N_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _split_into_block_masks(bits: int, n_blocks: int) -> list[int]:
    """Distribute the set bits of a signed integer round-robin across ``n_blocks`` signed masks."""
    bit_masks = [1 << position for position in range(N_BITS - 1)] + [-1 << (N_BITS - 1)]
    set_bits = [mask for mask in bit_masks if bits & mask]
    return [sum(set_bits[block::n_blocks]) for block in range(n_blocks)]


def _get_bucket_split_masks(extremes: list[int], max_distance: int) -> tuple[list[int]]:
    """Return masks that split a bucket, given the bitwise AND and OR of its members in ``extremes``.

    Any two members within ``max_distance`` are equal under at least one mask.
    """
    varying_bits = extremes[0] ^ extremes[1]
    return (
        [
            ~varying_bits | block
            for block in _split_into_block_masks(varying_bits, max_distance + 1)
        ],
    )


def _build_candidate_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Bucket distinct fingerprints into bounded ``members`` arrays so every pair within ``max_distance`` shares one."""
    masks = [
        sum(blocks)
        for blocks in combinations(
            _split_into_block_masks(-1, max_distance + MIN_MATCHING_BLOCKS),
            MIN_MATCHING_BLOCKS,
        )
    ]
    # Repartition first: a file split holds millions of fingerprints, too many to explode by mask in one task.
    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    members = repartitioned.select(
        "fingerprint", F.explode(F.lit(masks).cast("array<bigint>")).alias("mask")
    )
    bucket_key, finalized_dfs = ["bits", "mask"], []
    # More than 2**d distinct members vary in more than d bits, so each split fixes another bit and the loop terminates.
    is_oversized = F.col("size") > max(max_bucket, 2**max_distance)
    while True:
        members = members.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        bucket_sizes = members.groupBy(bucket_key).agg(F.count("*").alias("size"))
        candidate_buckets, n_oversized = materialize_and_count(
            bucket_sizes.where(F.col("size") > 1), is_oversized
        )
        candidates = materialize(
            lookup(members, candidate_buckets, bucket_key, "inner")
        )
        finalized_dfs.append(candidates.where(~is_oversized))
        if not n_oversized:
            return (
                union_all(finalized_dfs)
                .groupBy(bucket_key)
                .agg(F.sort_array(F.collect_set("fingerprint")).alias("members"))
            )
        extremes = F.array(F.bit_and("fingerprint"), F.bit_or("fingerprint")).alias(
            "extremes"
        )
        oversized_buckets = (
            candidates.where(is_oversized).groupBy(bucket_key).agg(extremes)
        )
        split_fn = partial(_get_bucket_split_masks, max_distance=max_distance)
        split_masks = materialize(
            with_row_udf_columns(
                oversized_buckets, split_fn, "masks array<bigint>", F.col("extremes")
            )
        )
        oversized_members = lookup(
            candidates.where(is_oversized), split_masks, bucket_key, "inner"
        )
        members = oversized_members.select(
            "fingerprint", F.explode("masks").alias("mask")
        ).distinct()


def _link_bucket_members(
    members: list[int], max_distance: int
) -> tuple[list[tuple[int, int]]]:
    """Return edges linking the first member of each connected component in a bucket to its other members.

    Two members are adjacent if their Hamming distance is at most ``max_distance``.
    """
    bits = np.array(members, np.int64).view(np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    roots = adjacency.argmax(axis=1)
    while not np.array_equal(
        new_roots := np.where(adjacency, roots[roots], len(bits)).min(axis=1), roots
    ):
        roots = new_roots
    return (
        [
            (members[root], members[i])
            for i, root in enumerate(roots.tolist())
            if root != i
        ],
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return (doc_id, variant, fingerprint, root) for each row, where ``root`` identifies its duplicate group."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("a shingle needs a word, and a distance cannot be negative")
    hashed = with_row_udf_columns(
        to_internal_schema(docs),
        lambda text: (simhash(text, shingle_words),),
        "fingerprint bigint",
        to_utf8_bytes("text"),
    )
    hashed = materialize(hashed.select(*DOCUMENT_KEY, "fingerprint"))
    buckets = _build_candidate_buckets(
        materialize(hashed.select("fingerprint").distinct()), max_distance, max_bucket
    )
    link_fn = partial(_link_bucket_members, max_distance=max_distance)
    edges = with_row_udf_columns(
        buckets, link_fn, "links array<struct<a: bigint, b: bigint>>", F.col("members")
    )
    components = connected_components(edges.select(F.inline("links")))
    grouped = lookup(hashed, components, {"fingerprint": "node"})
    return materialize(grouped.withColumn("root", F.coalesce("root", "fingerprint")))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each row.

    ``component_id`` is the smallest doc_id in the row's connected component. Fingerprints are linked if
    they differ in at most ``max_distance`` bits. They are computed from word shingles, including repeats,
    after lowercasing A-Z and splitting on ASCII whitespace. A text shorter than ``shingle_words`` forms a
    single shingle. Null or blank text has fingerprint 0 and is matched normally.
    ``max_bucket`` limits how many fingerprints are compared at once and does not affect the result.

    Rows that share a doc_id are grouped independently by their text. Rows with a null doc_id are matched
    normally, and a group with only null doc_ids has a null component_id. Other columns are not read.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, max_bucket)
    group_stats = grouped.groupBy("root").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("size")
    )
    labelled = lookup(
        grouped, materialize(group_stats.where(F.col("size") > 1)), "root"
    )
    return labelled.select(
        "doc_id", "fingerprint", F.coalesce("first_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep the row with the smallest doc_id in each of the ``near_duplicate_groups``, preserving all columns.

    Null doc_ids sort last. Ties on doc_id are broken by a hash of the text. If both are equal, an
    arbitrary row is kept.
    """
    sort_keys = {
        "lacks_id": F.isnull("doc_id"),
        "id": F.zeroifnull("doc_id"),
        "variant": F.col("variant"),
    }
    groups = (
        _assign_duplicate_groups(docs, shingle_words, max_distance, max_bucket)
        .withColumns(sort_keys)
        .groupBy("root")
    )
    canonical_keys = groups.agg(F.min(F.struct(*sort_keys)).alias("first")).select(
        "first.*"
    )
    # Spark drops duplicates before the shuffle, and the join reuses the window's partitioning.
    row_number = F.row_number().over(Window.partitionBy(*sort_keys).orderBy("variant"))
    deduplicated = (
        to_internal_schema(docs)
        .withColumns(sort_keys)
        .withColumn("copy", row_number)
        .where(F.col("copy") == 1)
    )
    return from_internal_schema(
        deduplicated.join(canonical_keys, list(sort_keys)), docs
    )
