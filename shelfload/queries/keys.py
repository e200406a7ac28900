"""Validate staged tables against their declared key and length constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from shelfload.declarations import Field, ForeignKey, Table
from shelfload.lending.tables import EMPLOYEES, LIBRARY, LOANS, RETURNS
from shelfload.operators import constraints, joins, root_causes
from shelfload.operators.rows import most_complete_rows
from shelfload.queries.inputs import output, read_staged
from shelfload.sources.parquet import read_table


def _make_key_only_table(name: str, *primary_key: str, **parents: Table) -> Table:
    fields = tuple(
        Field(column, LongType()) for column in dict.fromkeys([*primary_key, *parents])
    )
    return Table(
        name,
        fields,
        primary_key,
        tuple(ForeignKey((column,), parent) for column, parent in parents.items()),
    )


CUSTOMER = _make_key_only_table("customer", "c_custkey")
SUPPLIER = _make_key_only_table("supplier", "s_suppkey")
PART = _make_key_only_table("part", "p_partkey")
ORDERS = _make_key_only_table("orders", "o_orderkey", o_custkey=CUSTOMER)
LINEITEM = _make_key_only_table(
    "lineitem",
    "l_orderkey",
    "l_linenumber",
    l_orderkey=ORDERS,
    l_partkey=PART,
    l_suppkey=SUPPLIER,
)
ORDER_TABLES = (CUSTOMER, SUPPLIER, PART, ORDERS, LINEITEM)


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's distinct primary key count with its row count."""
    return constraints.key_uniqueness(read_staged(spark, data_dir), LIBRARY)


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched child rows for each foreign key."""
    return constraints.foreign_key_coverage(read_staged(spark, data_dir), LIBRARY)


def orphan_returns(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find returns with no matching loan. Write the full rows and their loan IDs as separate reports."""
    returns, loans = read_staged(spark, data_dir, RETURNS, LOANS).values()
    report_store = output(spark, target)
    orphans = report_store.replace(
        "orphan_returns", joins.find_orphans(returns, loans, "issued_id")
    )
    report_store.replace("orphan_return_keys", orphans.select("issued_id"))
    return orphans


def orphan_return_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan IDs of ``orphan_returns``, including duplicates, reading only the join key of each table."""
    return joins.find_orphan_keys(
        *read_staged(spark, data_dir, RETURNS, LOANS).values(), "issued_id"
    )


def pk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys that would block a refresh."""
    return constraints.primary_key_violations(read_staged(spark, data_dir), LIBRARY)


def fk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no matching parent and count the affected rows."""
    return constraints.foreign_key_violations(read_staged(spark, data_dir), LIBRARY)


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that exceed each declared length limit."""
    return constraints.length_violations(read_staged(spark, data_dir), LIBRARY)


def fk_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parents by their number of child rows, including zero, for each foreign key."""
    return constraints.foreign_key_fanout(read_staged(spark, data_dir), LIBRARY)


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the columns with conflicting values for each duplicate primary key."""
    return constraints.key_conflicts(read_staged(spark, data_dir), LIBRARY)


def loose_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys that would collide in a database that ignores case and trailing spaces."""
    return constraints.loose_key_collisions(read_staged(spark, data_dir), LIBRARY)


def blocking_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the otherwise valid rows quarantined because of each invalid or missing key, to prioritise repairs."""
    return root_causes.blocking_keys(read_staged(spark, data_dir), LIBRARY)


def repair_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank invalid and missing keys by how many employees, loans and returns fixing that key alone would release."""
    count_columns = {"n_employees": EMPLOYEES, "n_loans": LOANS, "n_returns": RETURNS}
    return root_causes.repair_priorities(
        read_staged(spark, data_dir), LIBRARY, count_columns
    )


def dedupe_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged loans, keeping the most complete row for each loan ID."""
    return most_complete_rows(
        read_table(spark, data_dir, LOANS.name), LOANS.primary_key
    )


def validate_order_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the primary and foreign keys of the retail order tables, including one composite key."""
    return constraints.key_summary(
        read_staged(spark, data_dir, *ORDER_TABLES), ORDER_TABLES
    )
