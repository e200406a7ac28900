"""Fast, approximate profiling of very large staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from shelfload.concurrency import map_concurrently
from shelfload.declarations import Table
from shelfload.functions.casts import try_date
from shelfload.lending.tables import EMPLOYEES, LOANS, MEMBERS, RETURNS
from shelfload.operators import sketches
from shelfload.operators.frames import prepend_literal_columns, union_all
from shelfload.queries.inputs import MEMBERS_NEXT, output, read_staged
from shelfload.sources.parquet import read_table, read_tables


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count to help identify candidate keys."""
    return sketches.approx_distinct(read_staged(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate string length quantiles per column, so a single outlier does not skew column sizing."""
    return sketches.length_quantiles(read_staged(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values that account for at least 1% of a table's rows, without counting every key."""
    child_tables = (EMPLOYEES, LOANS, RETURNS)
    return sketches.hot_foreign_keys(
        read_staged(spark, data_dir, *child_tables), child_tables
    )


def approx_orphan_screen(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store a Bloom filter of loan IDs, and list the loan IDs in the returns table that are definitely not in it."""
    returns_df, loans_df = read_staged(spark, data_dir, RETURNS, LOANS).values()
    bloom_filter_df = output(spark, target).replace(
        "loan_id_filter", sketches.build_bloom_filter(loans_df, "issued_id")
    )
    return sketches.find_definitely_absent_keys(
        returns_df, "issued_id", bloom_filter_df
    )


def approx_key_overlap(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store member ID sketches for both member exports and the loans table, and estimate their pairwise overlap."""
    key_cols = {
        MEMBERS.name: "member_id",
        MEMBERS_NEXT: "member_id",
        LOANS.name: "issued_member_id",
    }
    tables = read_tables(spark, data_dir, key_cols)
    key_sketches = {
        name: sketches.build_key_sketch(tables[name], key_col)
        for name, key_col in key_cols.items()
    }
    return sketches.estimate_overlaps(output(spark, target).replace_all(key_sketches))


def sampled_quality_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of dates that would load as null, using about 50,000 random rows per table."""

    def estimate_null_fraction(table: Table) -> DataFrame:
        [date_col] = table.columns_of_type(DateType)
        estimate_df = sketches.estimate_fraction(
            read_table(spark, data_dir, table.name), try_date(F.col(date_col)).isNull()
        )
        return prepend_literal_columns(
            estimate_df.withColumnRenamed("share", "null_share"), table_name=table.name
        )

    return union_all(
        map_concurrently(spark, estimate_null_fraction, [MEMBERS, LOANS, RETURNS])
    )
