"""Corpus preprocessing pipeline: toxicity filtering, line and near-duplicate removal, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
corpus directory containing ``documents``, ``labels`` and ``benchmark``. Every stage except the last preserves
its input columns, regardless of their names, and empty input produces empty output. Usage:

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py CORPUS_FOLDER NEW_OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfload import build_session
from shelfload.llm import bpe, decontamination, line_dedup, queries, simhash, toxicity
from shelfload.llm.corpus import (
    from_internal_schema,
    to_internal_schema,
    internal_column_name,
)
from shelfload.sources.parquet import read_table
from shelfload.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.7 or higher by a toxicity model trained on the corpus's labelled documents.

    Rows are scored on text only, with null treated as empty. If there are no toxic labels, all rows are kept.
    """
    return toxicity.drop_toxic(docs, queries.build_toxicity_model(spark, sf_dir))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by three or more documents from all but the last one, and update ``n_chars``.

    No rows are dropped, even if their text becomes empty. Rows with a null text or doc_id are unchanged, and rows
    with the same doc_id count as one document.
    """
    deduped_df = line_dedup.drop_common_lines(to_internal_schema(docs))
    if "n_chars" in docs.columns:
        col_name = internal_column_name(docs, "n_chars")
        length = F.length("text").cast(deduped_df.schema[col_name].dataType)
        deduped_df = deduped_df.withColumn(
            col_name, F.when(F.col("n_dropped") > 0, length).otherwise(F.col(col_name))
        )
    return from_internal_schema(deduped_df, docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates using SimHash, keeping the row with the smallest doc_id in each cluster.

    Exact duplicates are also removed. All texts that are null or contain no words form a single cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or an entire shorter item. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids) for each row. Null text yields no tokens."""
    return queries.token_digests(
        bpe.encode_and_decode(docs, bpe.BytePairCodec()), "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
