"""The internal document schema shared by the operators, and bounded sampling helpers for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfload.sources.scratch import materialize

# Identifies a document even when doc_id is null or shared by different texts. ``variant`` is a hash of the text.
DOCUMENT_KEY = ("doc_id", "variant")

BINS_PER_DOUBLING = 16


def _internal_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name in ("doc_id", "text") else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]


def to_internal_schema(docs: DataFrame) -> DataFrame:
    """Cast ``doc_id`` and ``text``, add ``variant``, and rename pass-through columns to avoid name collisions."""
    text = F.col("text").cast("string")
    typed_columns = {
        "doc_id": F.col("doc_id").cast("bigint"),
        "text": text,
        "variant": F.xxhash64(text),
    }
    return docs.toDF(*_internal_column_names(docs)).withColumns(typed_columns)


def internal_column_name(docs: DataFrame, name: str) -> str:
    """Return the name that a column of ``docs`` has in the internal schema."""
    return _internal_column_names(docs)[docs.columns.index(name)]


def from_internal_schema(
    df: DataFrame, docs: DataFrame, *result_columns: str
) -> DataFrame:
    """Restore the original columns of ``docs`` from the internal schema, followed by ``result_columns``."""
    name_pairs = zip(_internal_column_names(docs), docs.columns)
    return df.select(
        *[
            F.col(alias).alias(name)
            for alias, name in name_pairs
            if name.lower() not in result_columns
        ],
        *result_columns,
    )


def join_on_document_key(
    corpus: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Null-safe join documents in the internal schema to a table with at most one row per ``DOCUMENT_KEY``."""
    aliases = {name: f"_{name}" for name in DOCUMENT_KEY}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return corpus.join(
        lookup_df.withColumnsRenamed(aliases), join_conditions, how
    ).drop(*aliases.values())


def to_utf8_bytes(column: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def sample_by_hash(df: DataFrame, key: Column, n_rows: int, limit: int) -> DataFrame:
    """Sample about 90% of ``limit`` rows by key hash, without a shuffle. Keep all rows if ``n_rows <= limit``."""
    # Undersample slightly so that a final, order-dependent limit only takes effect for heavily duplicated keys.
    return (
        df
        if n_rows <= limit
        else df.where(F.pmod(F.xxhash64(key), F.lit(n_rows)) < 0.9 * limit)
    )


def bounded_sample(df: DataFrame, key: Column, n_rows: int, limit: int) -> DataFrame:
    """Apply ``sample_by_hash`` with a hard cap of ``limit`` rows, for collecting to the driver."""
    return sample_by_hash(df, key, n_rows, limit).limit(limit)


def approx_top_rows(df: DataFrame, score_column: str, limit: int) -> DataFrame:
    """Return the rows above the lowest score threshold that keeps at most ``limit`` rows. Scores must be positive.

    The threshold comes from a histogram. A sort with a limit would send ``limit`` rows from every task to one partition.
    """
    binned = materialize(
        df.withColumn("level", F.floor(F.log2(score_column) * BINS_PER_DOUBLING))
    )
    cumulative_count = 0
    for bin_index, count in sorted(
        binned.groupBy("level").count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count > limit:
            return binned.where(F.col("level") > bin_index).drop("level")
    return binned.drop("level")
