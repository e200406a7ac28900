"""Refresh related tables, quarantining invalid rows and their dependents and publishing the valid rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfload.concurrency import map_concurrently
from shelfload.declarations import (
    ForeignKey,
    Table,
    group_by_dependency_level,
    sort_by_dependency,
)
from shelfload.operators.conform import (
    conform_to_schema,
    restore_staged_keys,
    with_typed_keys,
)
from shelfload.operators.constraints import (
    flag_orphans,
    exceeds_max_length,
    parent_key_column_name,
)
from shelfload.operators.frames import (
    Tables,
    all_not_null,
    column,
    prepend_literal_columns,
    repeat_rows,
    union_all,
)
from shelfload.operators.joins import (
    KeySample,
    join_by_key,
    lookup,
    materialize_for_broadcast,
)
from shelfload.operators.rows import (
    resolve_keys,
    deduplicate_with_counts,
    deduplicate_dropping_conflicts,
)
from shelfload.sources.namespace import Namespace, TableVersion
from shelfload.sources.scratch import materialize, materialize_and_count

LOADED = "loaded"
REPEAT = "repeat"
KEY_CONFLICT = "key_conflict"
ORPHAN = "orphan"
ADDED = "added"
RELEASED = "released"
WAITING = "waiting"
MATCH_TYPES = ("null", "exact", "loose", ORPHAN)


def quarantine_name(table: Table) -> str:
    return f"{table.name}_quarantine"


def _classify_keys(
    staged_df: DataFrame, table: Table, loaded_parents: Tables, sample: KeySample
) -> DataFrame:
    """Return one staged row per non-null key, with its row count in ``_n_copies`` and the first row's ``_outcome``.

    Duplicates are reduced to a count so that they do not pass through the joins. A valid row with
    duplicates is stored under ``REPEAT``, so building the quarantine can skip the ``LOADED`` partition.
    """
    key = table.primary_key
    deduplicated_df = resolve_keys(staged_df, key, sample).select(
        *map(column, key), "_row.*", "_n_copies", "_conflict"
    )
    outcome = (
        F.when(F.col("_conflict"), KEY_CONFLICT)
        .when(exceeds_max_length(table), "too_long")
        .when(F.col("_orphan"), ORPHAN)
        .when(F.col("_n_copies") > 1, REPEAT)
        .otherwise(LOADED)
    )
    flagged_df = flag_orphans(
        deduplicated_df,
        table.foreign_keys,
        loaded_parents,
        "_orphan",
        like=staged_df,
        sample=sample,
    )
    return materialize(
        flagged_df.withColumn("_outcome", outcome).drop("_conflict", "_orphan"),
        partition_by="_outcome",
    )


def _rejected_rows(
    staged_df: DataFrame, classified_df: DataFrame, table: Table, sample: KeySample
) -> DataFrame:
    """Return every rejected staged row unchanged, with ``_table_name`` and ``_outcome`` prepended."""
    key = table.primary_key
    outcome = F.col("_outcome")
    conflict_keys_df = materialize_for_broadcast(
        classified_df.where(outcome == KEY_CONFLICT).select(*map(column, key))
    )
    conflicts_df = prepend_literal_columns(
        deduplicate_with_counts(
            lookup(staged_df, conflict_keys_df, key, "left_semi", like=sample)
        ),
        _outcome=KEY_CONFLICT,
    )
    non_conflicting_df = classified_df.where(
        ~outcome.isin(LOADED, KEY_CONFLICT)
    ).select(*map(column, conflicts_df.columns))
    first_outcome = F.when(outcome == REPEAT, LOADED).otherwise(outcome)
    outcome_counts = F.explode(
        F.create_map(first_outcome, F.lit(1), F.lit(REPEAT), F.col("_n_copies") - 1)
    )
    rejected_counts_df = (
        non_conflicting_df.union(conflicts_df)
        .select(
            outcome_counts.alias("_outcome", "_n_copies"),
            *map(column, staged_df.columns),
        )
        .where(outcome != LOADED)
    )
    null_key_df = prepend_literal_columns(
        staged_df.where(~all_not_null(key)), _outcome="null_key"
    )
    return prepend_literal_columns(
        repeat_rows(rejected_counts_df, "_n_copies").unionByName(null_key_df),
        _table_name=table.name,
    )


def _to_final_schema(valid_df: DataFrame, table: Table) -> DataFrame:
    """Conform rows that passed ``flag_orphans`` to the published schema."""
    resolved_keys = {
        key.columns[0]: column(parent_key_column_name(key))
        for key in table.foreign_keys
        if key.loose
    }
    return conform_to_schema(
        restore_staged_keys(valid_df, table).withColumns(resolved_keys), table
    )


def _publish_with_quarantine(
    staged: Tables, tables: Sequence[Table], final: Namespace
) -> Tables:
    """Atomically publish all tables and their quarantine tables, and return each ``_classify_keys`` result."""
    typed_key_dfs = {
        table.name: with_typed_keys(staged[table.name], table) for table in tables
    }
    samples = {
        table.name: KeySample(typed_key_dfs[table.name], table.key_columns)
        for table in tables
    }
    classified_dfs: dict[str, DataFrame] = {}

    def get_valid_rows(table: Table) -> DataFrame:
        if table.name not in classified_dfs:
            return final.read(table.name)
        return _to_final_schema(
            classified_dfs[table.name].where(F.col("_outcome").isin(LOADED, REPEAT)),
            table,
        )

    def classify_table(table: Table) -> tuple[str, DataFrame]:
        parent_dfs = {
            key.parent.name: get_valid_rows(key.parent) for key in table.foreign_keys
        }
        return table.name, _classify_keys(
            typed_key_dfs[table.name], table, parent_dfs, samples[table.name]
        )

    def write_drafts(table: Table) -> list[TableVersion]:
        rejected_df = _rejected_rows(
            typed_key_dfs[table.name],
            classified_dfs[table.name],
            table,
            samples[table.name],
        )
        return final.draft_all(
            {
                table.name: get_valid_rows(table),
                quarantine_name(table): restore_staged_keys(rejected_df, table),
            }
        )

    for level in group_by_dependency_level(tables):
        classified_dfs.update(map_concurrently(final.spark, classify_table, level))
    final.publish(
        *[
            version
            for drafts in map_concurrently(final.spark, write_drafts, tables)
            for version in drafts
        ]
    )
    return classified_dfs


def refresh_with_quarantine(
    staged: Tables, tables: Sequence[Table], final: Namespace
) -> DataFrame:
    """Atomically publish every table's valid rows along with a quarantine table of its rejected rows.

    Each row gets the first outcome that applies: null_key, repeat (an exact duplicate after the first),
    key_conflict, too_long, orphan (its parent was not loaded) or loaded. Returns row counts by table
    and outcome from the written data. Parents not in ``tables`` are read from their published version.
    """

    def read_outcomes(table: Table) -> DataFrame:
        loaded_df = prepend_literal_columns(
            final.read(table.name).select(), _table_name=table.name, _outcome=LOADED
        )
        return loaded_df.unionByName(
            final.read(quarantine_name(table)).select("_table_name", "_outcome")
        )

    _publish_with_quarantine(staged, tables, final)
    counts_df = (
        union_all(map(read_outcomes, tables)).groupBy("_table_name", "_outcome").count()
    )
    return counts_df.toDF("table_name", "outcome", "n_rows")


def refresh_with_match_counts(
    staged: Tables, tables: Sequence[Table], final: Namespace
) -> DataFrame:
    """Like ``refresh_with_quarantine``, but count otherwise valid rows by match type for each loose foreign key."""
    classified_dfs = _publish_with_quarantine(staged, tables, final)

    def classify_match(key: ForeignKey) -> Column:
        child_value = column(key.columns[0])
        parent_value = column(parent_key_column_name(key))
        match_type = (
            F.when(child_value.isNull(), "null")
            .when(child_value == parent_value, "exact")
            .when(child_value != parent_value, "loose")
        )
        return match_type.otherwise(ORPHAN)

    def count_match_types(key: ForeignKey, match_type: Column) -> Column:
        counts = [
            F.count_if(match_type == label).alias(f"n_{label}")
            for label in (*MATCH_TYPES, LOADED)
        ]
        return F.struct(F.lit(key.columns[0]).alias("child_column"), *counts)

    def build_match_report(table: Table) -> DataFrame:
        loose_keys = {
            f"kind_{index}": key
            for index, key in enumerate(table.foreign_keys)
            if key.loose
        }
        eligible_df = classified_dfs[table.name].where(
            F.col("_outcome").isin(LOADED, REPEAT, ORPHAN)
        )
        published_df = final.read(table.name).select(
            *[F.lit(LOADED).alias(name) for name in loose_keys]
        )
        match_types_df = published_df.union(
            eligible_df.select(*map(classify_match, loose_keys.values()))
        )
        totals_df = match_types_df.agg(
            F.array(
                *[
                    count_match_types(key, F.col(name))
                    for name, key in loose_keys.items()
                ]
            ).alias("per_key")
        )
        return prepend_literal_columns(
            totals_df.select(F.inline("per_key")), child_table=table.name
        )

    return union_all(
        build_match_report(table)
        for table in tables
        if any(key.loose for key in table.foreign_keys)
    )


def _get_new_valid_rows(
    incoming_df: DataFrame, table: Table, published_df: DataFrame
) -> DataFrame:
    """Return valid rows with unpublished keys. The input is materialized because deduplication scans it three times."""
    key = table.primary_key
    valid_df = deduplicate_dropping_conflicts(
        materialize(with_typed_keys(incoming_df, table)), key
    ).where(~exceeds_max_length(table))
    return join_by_key(
        valid_df, published_df.select(*map(column, key)), key, "left_anti"
    )


def release_quarantined(
    deliveries: Tables, tables: Sequence[Table], final: Namespace
) -> DataFrame:
    """Insert late-arriving parent rows, then load the quarantined orphans whose parents now exist.

    ``deliveries`` holds staged rows for tables without foreign keys; valid rows with new keys are
    appended. Published rows are not rewritten, and all changes are published atomically, so the
    operation is safe to interrupt and idempotent. Returns (table_name, key_value, outcome) for
    each row that was added, released or is still waiting.
    """
    if child_tables := [
        table.name
        for table in tables
        if table.name in deliveries and table.foreign_keys
    ]:
        raise ValueError(
            f"rows can be added only to tables without foreign keys, not to {child_tables}"
        )
    drafts: dict[str, TableVersion] = {}

    def read_current(name: str) -> DataFrame:
        return final.scan(drafts[name]) if name in drafts else final.read(name)

    def draft_changes(table: Table) -> DataFrame:
        quarantine_df = final.read(quarantine_name(table))
        outcome = F.col("_outcome")
        if table.name in deliveries:
            df = _get_new_valid_rows(
                deliveries[table.name], table, read_current(table.name)
            ).withColumn("_now", F.lit(ADDED))
        else:
            orphans_df = with_typed_keys(quarantine_df.where(outcome == ORPHAN), table)
            parent_dfs = {
                key.parent.name: read_current(key.parent.name)
                for key in table.foreign_keys
            }
            flagged_df = flag_orphans(
                orphans_df, table.foreign_keys, parent_dfs, "_orphan"
            )
            df = flagged_df.withColumn(
                "_now", F.when(F.col("_orphan"), WAITING).otherwise(RELEASED)
            )
        df, n_loaded = materialize_and_count(df, F.col("_now") != WAITING)
        if n_loaded:
            changes = {
                table.name: _to_final_schema(df.where(F.col("_now") != WAITING), table)
            }
            if table.name not in deliveries:
                waiting_df = restore_staged_keys(
                    df.where(F.col("_now") == WAITING), table
                )
                remaining_df = quarantine_df.where(outcome != ORPHAN).union(
                    waiting_df.select(*map(column, quarantine_df.columns))
                )
                changes[quarantine_name(table)] = remaining_df
            append_draft, *quarantine_drafts = final.draft_all(changes)
            drafts.update(
                {
                    version.name: version
                    for version in [final.appended(append_draft), *quarantine_drafts]
                }
            )
        key_value = F.concat_ws(
            ",", *[column(name).cast("string") for name in table.primary_key]
        )
        return df.select(F.lit(table.name), key_value, "_now").toDF(
            "table_name", "key_value", "outcome"
        )

    affected_tables = [
        table
        for table in sort_by_dependency(tables)
        if table.name in deliveries or table.foreign_keys
    ]
    report_df = union_all(map(draft_changes, affected_tables))
    if drafts:
        final.publish(*drafts.values())
    return report_df
