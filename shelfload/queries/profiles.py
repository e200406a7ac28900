"""Jobs that compute exact profiles of the staged tables and discover keys and dependencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfload.lending.tables import LIBRARY
from shelfload.operators import discovery, profile, reconcile
from shelfload.queries.inputs import read_staged


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each staged table, including duplicates, without reading any columns."""
    return reconcile.row_counts(read_staged(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every staged column, scanning each table once without shuffling its rows."""
    return profile.null_counts(read_staged(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null, blank and distinct counts, maximum length and min/max values for every column."""
    return profile.column_profile(read_staged(spark, data_dir))


def staged_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum value length and a padded storage width for every staged column."""
    return profile.text_widths(read_staged(spark, data_dir))


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's ten most frequent values to expose defaults, missing-value tokens and hot keys."""
    return profile.frequent_values(read_staged(spark, data_dir))


def value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's value patterns to expose malformed IDs, dates, amounts and phone numbers."""
    return profile.value_patterns(read_staged(spark, data_dir))


def hidden_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tabs, line breaks, non-breaking spaces and combining marks that make identical-looking values differ."""
    return profile.hidden_characters(read_staged(spark, data_dir))


def type_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which staged columns hold dates or amounts and count the values that would be cast to null."""
    return discovery.column_types(read_staged(spark, data_dir))


def key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns and column pairs that are candidate primary keys."""
    return discovery.candidate_keys(read_staged(spark, data_dir))


def fk_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover declared and undeclared foreign keys, such as branch manager IDs that reference employees."""
    return discovery.foreign_keys(read_staged(spark, data_dir), LIBRARY)


def dependency_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure approximate functional dependencies to expose denormalised columns, such as the book title on a loan."""
    return discovery.dependencies(read_staged(spark, data_dir))
