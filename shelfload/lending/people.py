"""Member deduplication and employee reporting hierarchies."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfload.functions.casts import blank_to_null, try_date
from shelfload.functions.text import folded
from shelfload.lending.tables import BRANCH, EMPLOYEES, LOANS, MEMBERS
from shelfload.operators.conform import get_unambiguous_rows
from shelfload.operators.graph import (
    connected_components,
    resolve_chains,
    build_shared_key_edges,
)
from shelfload.operators.joins import drop_matched, join_by_key, keep_matched, lookup
from shelfload.operators.rows import deduplicate_dropping_conflicts
from shelfload.operators.similarity import find_similar_pairs
from shelfload.sources.namespace import Namespace
from shelfload.sources.scratch import materialize

MATCH_FIELDS = ("name", "address", "joined")


def normalize_member_fields(members: DataFrame) -> DataFrame:
    """Normalize unambiguous members to (member_id, name, address, joined) strings; empty or invalid values become null."""
    return get_unambiguous_rows(members, MEMBERS).select(
        "member_id",
        folded(F.col("member_name")).alias("name"),
        folded(F.col("member_address")).alias("address"),
        F.col("reg_date").cast("string").alias("joined"),
    )


def find_near_duplicate_members(members: DataFrame) -> DataFrame:
    """Find pairs of members with the same address whose names are within an edit distance of two."""
    match_records = (
        normalize_member_fields(members)
        .select("member_id", "address", "name")
        .toDF("id", "block", "text")
    )
    return find_similar_pairs(match_records).toDF("member_a", "member_b", "distance")


def cluster_duplicate_members(members: DataFrame) -> DataFrame:
    """Return each member with its cluster's smallest member id (``survivor_id``) and ``cluster_size``.

    Two members are linked if they match on at least two of name, address and registration date.
    Clusters are the connected components of that graph.
    """
    normalized = materialize(normalize_member_fields(members))
    match_keys = [
        F.when(
            F.col(a).isNotNull() & F.col(b).isNotNull(),
            F.array(F.lit(f"{a},{b}"), a, b),
        )
        for a, b in combinations(MATCH_FIELDS, 2)
    ]
    components = connected_components(
        build_shared_key_edges(normalized, "member_id", F.array(*match_keys))
    )
    id_mapping = components.toDF("member_id", "survivor_id")
    cluster_sizes = id_mapping.groupBy("survivor_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    all_members = join_by_key(
        normalized.select("member_id"), id_mapping, "member_id", "left"
    )
    assignments = all_members.withColumn(
        "survivor_id", F.coalesce("survivor_id", "member_id")
    )
    return lookup(assignments, cluster_sizes, "survivor_id", like=id_mapping).fillna(
        {"cluster_size": 1}
    )


def merged_cards(member_records: DataFrame) -> DataFrame:
    """Merge staged member records into one typed row per ``survivor_id``, with the record count as ``n_cards``.

    Keeps the earliest registration date, and the latest non-blank name and address, each chosen independently.
    """
    reg_date = try_date(F.col("reg_date"))

    def get_latest_non_blank(column: str) -> Column:
        candidate = F.when(
            blank_to_null(F.col(column)).isNotNull(),
            F.struct(reg_date, "member_id", column),
        )
        return F.max(candidate)[column].alias(column)

    aggregations = (
        get_latest_non_blank("member_name"),
        get_latest_non_blank("member_address"),
        F.min(reg_date).alias("reg_date"),
    )
    merged = member_records.groupBy("survivor_id").agg(
        *aggregations, F.count("*").alias("n_cards")
    )
    return merged.withColumnRenamed("survivor_id", "member_id")


def merge_members(members: DataFrame, loans: DataFrame, target: Namespace) -> DataFrame:
    """Publish one member per ``cluster_duplicate_members`` cluster and the reassigned staged loans in a single step.

    The ``merged_cards`` table keeps the original row of each merged record with its survivor_id, and
    ``members_set_aside`` quarantines rows with a null or conflicting id. Returns the members with
    ``n_cards``, ``n_loans`` as written, and ``n_moved``, the number of those loans reassigned from a duplicate.
    """
    # A singleton is its own survivor, so only the few duplicate clusters need joining to members and loans.
    duplicates = materialize(
        cluster_duplicate_members(members)
        .where(F.col("cluster_size") > 1)
        .drop("cluster_size")
    )
    member_records = materialize(
        join_by_key(
            deduplicate_dropping_conflicts(members, MEMBERS.primary_key),
            duplicates,
            "member_id",
            "left",
        )
    )
    merged = materialize(
        merged_cards(
            member_records.withColumn(
                "survivor_id", F.coalesce("survivor_id", "member_id")
            )
        )
    )
    id_mapping = duplicates.where(F.col("member_id") != F.col("survivor_id"))
    join_key = {"issued_member_id": "member_id"}
    remapped_loans = lookup(loans, id_mapping, join_key).withColumn(
        "issued_member_id", F.coalesce("survivor_id", "issued_member_id")
    )
    written = target.replace_all(
        {
            MEMBERS.name: merged.drop("n_cards"),
            LOANS.name: remapped_loans.drop("survivor_id"),
            "merged_cards": member_records.dropna(subset="survivor_id"),
            "members_set_aside": drop_matched(members, member_records, "member_id"),
        }
    )

    def count_loans_per_member(df: DataFrame) -> DataFrame:
        return df.groupBy(F.col("issued_member_id").alias("member_id")).agg(
            F.count("*").alias("n_loans")
        )

    reassigned_by_survivor = join_by_key(
        count_loans_per_member(loans), id_mapping, "member_id"
    ).groupBy(F.col("survivor_id").alias("member_id"))
    members_with_counts = join_by_key(
        merged, count_loans_per_member(written[LOANS.name]), "member_id", "left"
    )
    return join_by_key(
        members_with_counts,
        reassigned_by_survivor.agg(F.sum("n_loans").alias("n_moved")),
        "member_id",
        "left",
    ).fillna(0)


def resolve_reporting_lines(employees: DataFrame, branch: DataFrame) -> DataFrame:
    """Traverse each employee's branch manager chain and classify the outcome as 'top', 'dead_end' or 'circle' (a cycle)."""
    valid_employees = get_unambiguous_rows(employees, EMPLOYEES).select(
        "emp_id", "branch_id"
    )
    branches = get_unambiguous_rows(branch, BRANCH).select("branch_id", "manager_id")
    managed_branches = keep_matched(
        branches, valid_employees, {"manager_id": "emp_id"}, like=branch
    )
    employee_managers = materialize(
        lookup(valid_employees, managed_branches, "branch_id", like=employees)
    )
    chain_ends = resolve_chains(
        employee_managers.select(
            F.col("emp_id").alias("node"),
            F.nullif("manager_id", "emp_id").alias("next"),
        )
    )

    roots = employee_managers.where(F.col("manager_id") == F.col("emp_id")).select(
        "emp_id", F.lit("top").alias("outcome")
    )
    outcome = F.when(F.col("last").isNull(), "circle").otherwise(
        F.coalesce("outcome", F.lit("dead_end"))
    )
    return lookup(chain_ends, roots, {"last": "emp_id"}).select(
        F.col("node").alias("emp_id"),
        outcome.alias("outcome"),
        F.col("last").alias("last_emp_id"),
        F.col("n_steps").cast("int"),
    )
