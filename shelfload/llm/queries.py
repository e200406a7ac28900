"""Predefined jobs for a corpus directory. Each applies one operator to a table and returns one row per input row.

Long outputs are reduced to digests, so that runs can be audited and compared without storing texts again.
The directory contains ``documents`` (doc_id, text), ``pages`` (page_id, url, html), ``benchmark`` (item_id,
text) and ``labels`` (doc_id, toxic), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfload.llm import (
    bpe,
    decontamination,
    line_dedup,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
    warc,
)
from shelfload.llm.corpus import to_utf8_bytes
from shelfload.sources.parquet import read_table
from shelfload.sources.scratch import new_scratch_path


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams that appear in an earlier document, and count the words removed from each document."""
    deduped_df = substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    single_spaced = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _sha256(single_spaced).alias("kept_sha256")
    )


def archive_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the pages to dictionary-compressed WARC files in a new directory, and read back the record metadata."""
    output_dir = target or new_scratch_path(spark, "archives")
    warc.write_warc(read_table(spark, data_dir, "pages"), output_dir)
    records_df = warc.read_warc(spark, output_dir)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on all texts and two thirds of the labels, holding out the rest for evaluation."""
    docs, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.train_from_labels(docs, labels_df.where(~_is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the held-out set."""
    scored_df = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), build_toxicity_model(spark, data_dir)
    )
    score = F.col("toxicity")
    predicted = (score >= toxicity.TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def token_digests(encoded_df: DataFrame, *also: str) -> DataFrame:
    """Reduce ``bpe.encode_and_decode`` output to a token count and two digests, followed by the ``also`` columns."""
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _sha256(F.btrim(F.to_json("token_ids"), F.lit("[]"))).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
        *also,
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode every document with a byte-level BPE vocabulary and decode it again."""
    docs = read_table(spark, data_dir, "documents")
    return token_digests(bpe.encode_and_decode(docs, bpe.BytePairCodec(vocabulary)))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 16 shards, balanced by row count. Adding a shard would require a full reshuffle."""
    return sharding.shuffle_into_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        (F.length(to_utf8_bytes("text")).cast("bigint") + 1).alias("size"),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by three or more documents, keeping them only in the largest doc_id."""
    deduped_df = line_dedup.drop_common_lines(read_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking SimHash fingerprints within a Hamming distance of 3."""
    groups_df = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a word 10-gram from a benchmark item."""
    overlap_df = decontamination.contamination(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    n_items = F.size("item_ids").cast("bigint")
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        _sha256(item_ids_csv).alias("items_sha256"),
        "contaminated",
    )
