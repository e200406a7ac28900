"""Refresh related tables from staging, publishing them atomically only if all constraints are satisfied."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass, fields, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfload.concurrency import map_concurrently, run_concurrently
from shelfload.declarations import Table, group_by_dependency_level, relations
from shelfload.operators import constraints
from shelfload.operators.conform import conform_to_schema, count_cast_failures
from shelfload.operators.frames import (
    Tables,
    prepend_literal_columns,
    create_local_df,
    union_all,
)
from shelfload.operators.reconcile import require_equal_counts
from shelfload.plans.load import apply_foreign_keys
from shelfload.sources.namespace import Namespace, TableVersion

VIOLATIONS_REPORT = "broken_constraints"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Audit:
    """Load metrics for a staged table. The last three fields count rows that violate a constraint."""

    n_staged: int
    n_dropped: int
    n_candidate: int
    n_cast_lost: int
    n_bad_key: int = 0
    n_too_long: int = 0
    n_orphan: int = 0


class ConstraintViolation(NamedTuple):
    """A violated 'primary' key, 'foreign' key or 'length' limit, with row and value counts and the smallest value."""

    table_name: str
    column_name: str
    kind: str
    constraint_name: str | None
    n_rows: int
    n_values: int
    first_value: str | None

    def __str__(self) -> str:
        constraint = self.constraint_name or (
            "the length limit" if self.kind == "length" else "the primary key"
        )
        qualified_column = f"{self.table_name}.{self.column_name}"
        return f"{self.n_rows} rows break {constraint} on {qualified_column}, such as {self.first_value!r:.60}"


@dataclass(frozen=True)
class CandidateTable:
    """A typed table that has been written and audited but not yet published."""

    version: TableVersion
    audit: Audit
    breaches: tuple[ConstraintViolation, ...] = ()


def create_missing_tables(tables: Sequence[Table], final: Namespace) -> None:
    """Ensure the namespace exists and create any missing tables as empty tables."""
    published = final.versions()
    if missing := [table for table in tables if table.name not in published]:
        final.publish(
            *[
                TableVersion(table.name, table.schema, declared_only=True)
                for table in missing
            ]
        )


def _write_candidate(
    staged_df: DataFrame,
    table: Table,
    read_table: Callable[[str], DataFrame],
    final: Namespace,
) -> CandidateTable:
    """Write a typed table, collecting row-level metrics during the write."""
    observation = Observation()
    typed_df = conform_to_schema(
        staged_df, table, also=[count_cast_failures(table).alias("_n_lost")]
    )
    candidate_df = apply_foreign_keys(typed_df, table, read_table).observe(
        observation,
        F.count("*").alias("n_candidate"),
        F.zeroifnull(F.sum("_n_lost")).alias("n_cast_lost"),
        F.count_if(constraints.exceeds_max_length(table)).alias("n_too_long"),
    )
    version = final.draft(table.name, candidate_df.drop("_n_lost"))
    metrics = observation.get
    n_staged = staged_df.count() if table.keys_that("drop") else metrics["n_candidate"]
    return CandidateTable(
        version,
        Audit(
            n_staged=n_staged, n_dropped=n_staged - metrics["n_candidate"], **metrics
        ),
    )


def _check_primary_keys(
    data: Tables, tables: Sequence[Table]
) -> list[ConstraintViolation]:
    rows = constraints.summarize_primary_key_violations(data, tables).collect()
    return [ConstraintViolation(*row[:2], "primary", None, *row[2:]) for row in rows]


def _check_lengths(data: Tables, tables: Sequence[Table]) -> list[ConstraintViolation]:
    rows = (
        constraints.summarize_length_violations(data, tables).collect()
        if tables
        else []
    )
    return [ConstraintViolation(*row[:2], "length", None, *row[2:]) for row in rows]


def _check_foreign_keys(
    data: Tables, tables: Sequence[Table]
) -> tuple[list[ConstraintViolation], dict[str, int]]:
    """Return the foreign key violations and the orphan row count per table.

    Only tables that violate more than one foreign key need a separate row-level count.
    """
    enforced_tables = [
        replace(table, foreign_keys=tuple(table.keys_that("fail"))) for table in tables
    ]
    rows = (
        constraints.summarize_foreign_key_violations(data, enforced_tables).collect()
        if relations(enforced_tables)
        else []
    )
    violations = [
        ConstraintViolation(child, key, "foreign", f"FK_{child}_{parent}", *stats)
        for child, key, parent, *stats in rows
    ]
    n_orphan = {violation.table_name: violation.n_rows for violation in violations}
    if tables_to_recount := [
        table
        for table in tables
        if sum(violation.table_name == table.name for violation in violations) > 1
    ]:
        n_orphan.update(
            constraints.count_orphans_by_table(data, tables_to_recount).collect()
        )
    return violations, n_orphan


def build_candidates(
    staged: Tables, tables: Sequence[Table], final: Namespace
) -> list[CandidateTable]:
    """Write the tables in dependency order and audit them. Parents outside ``tables`` use their published version.

    Cast failures and length violations are counted during the write. Key constraints are then checked
    against the written Parquet files, so only the key columns need to be read.
    """
    candidates: dict[str, CandidateTable] = {}

    def read_table(name: str) -> DataFrame:
        return (
            final.scan(candidates[name].version)
            if name in candidates
            else final.read(name)
        )

    def write_table(table: Table) -> tuple[str, CandidateTable]:
        return table.name, _write_candidate(
            staged[table.name], table, read_table, final
        )

    for level in group_by_dependency_level(tables):
        candidates.update(map_concurrently(final.spark, write_table, level))

    data = {
        name: read_table(name)
        for name in {*candidates, *[key.parent.name for _, key in relations(tables)]}
    }
    stored_rows_df = union_all(
        prepend_literal_columns(data[name].select(), table_name=name)
        for name in candidates
    )
    n_stored, pk_violations, length_violations, (fk_violations, n_orphan) = (
        run_concurrently(
            final.spark,
            stored_rows_df.groupBy("table_name").count().collect,
            partial(_check_primary_keys, data, tables),
            partial(
                _check_lengths,
                data,
                [table for table in tables if candidates[table.name].audit.n_too_long],
            ),
            partial(_check_foreign_keys, data, tables),
        )
    )
    n_written = {
        name: candidate.audit.n_candidate for name, candidate in candidates.items()
    }
    require_equal_counts(
        n_written,
        dict.fromkeys(candidates, 0) | dict(n_stored),
        "writing the typed tables",
    )
    n_bad_key = {violation.table_name: violation.n_rows for violation in pk_violations}

    def attach_audit_results(name: str) -> CandidateTable:
        audit = replace(
            candidates[name].audit,
            n_bad_key=n_bad_key.get(name, 0),
            n_orphan=n_orphan.get(name, 0),
        )
        violations = [
            v
            for v in [*pk_violations, *fk_violations, *length_violations]
            if v.table_name == name
        ]
        return CandidateTable(
            candidates[name].version, audit, tuple(sorted(violations))
        )

    return [attach_audit_results(table.name) for table in tables]


def publish_if_valid(candidates: Sequence[CandidateTable], final: Namespace) -> bool:
    """Atomically publish all candidates unless any violates a constraint. Return whether they were published."""
    if violations := [
        violation for candidate in candidates for violation in candidate.breaches
    ]:
        log.warning(
            "Nothing was published:\n%s",
            "\n".join(f"  {violation}" for violation in violations),
        )
        return False
    final.publish(*[candidate.version for candidate in candidates])
    return True


def write_violations(candidates: Sequence[CandidateTable], reports: Namespace) -> None:
    """Overwrite the ``broken_constraints`` report with one row per ``ConstraintViolation``."""
    schema = (
        "table_name string, column_name string, kind string, constraint_name string,"
        " n_rows bigint, n_values bigint, first_value string"
    )
    violations = [
        violation for candidate in candidates for violation in candidate.breaches
    ]
    df = create_local_df(reports.spark, violations, schema).coalesce(1)
    reports.publish(
        reports.draft(VIOLATIONS_REPORT, df)
        if violations
        else TableVersion(VIOLATIONS_REPORT, df.schema)
    )


def refresh(
    staged: Tables,
    tables: Sequence[Table],
    final: Namespace,
    reports: Namespace | None = None,
) -> DataFrame:
    """Replace all tables or none, and return each table's ``Audit`` metrics with a ``published`` flag.

    Violations are logged, and written to ``reports`` if provided. Published child tables are validated
    only if they are included in ``tables``.
    """
    create_missing_tables(tables, final)
    candidates = build_candidates(staged, tables, final)
    published = publish_if_valid(candidates, final)
    if reports is not None:
        write_violations(candidates, reports)
    audit_schema = ", ".join(f"{field.name} bigint" for field in fields(Audit))
    return create_local_df(
        final.spark,
        [
            (candidate.version.name, *astuple(candidate.audit), published)
            for candidate in candidates
        ],
        f"table_name string, {audit_schema}, published boolean",
    )
