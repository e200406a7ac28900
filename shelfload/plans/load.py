"""Load staged strings into typed tables, one table at a time, without validating key or length constraints."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from shelfload.declarations import Table
from shelfload.functions.casts import strict_date
from shelfload.operators.conform import conform_to_schema, check_date_column
from shelfload.operators.constraints import with_resolved_parent_key
from shelfload.operators.frames import (
    Tables,
    column,
    prepend_literal_columns,
    create_local_df,
    union_all,
)
from shelfload.operators.joins import keep_matched
from shelfload.operators.profile import empty_columns
from shelfload.sources.namespace import Namespace, TableVersion

FIRST_LOAD = "first"

log = logging.getLogger(__name__)


def apply_foreign_keys(
    df: DataFrame, table: Table, read_parent: Callable[[str], DataFrame]
) -> DataFrame:
    """Resolve loose foreign keys to their parent key values and drop orphans where ``on_orphan`` is "drop"."""
    staged_df = df
    for key in table.foreign_keys:
        if key.loose:
            [name] = key.columns
            resolved_df = with_resolved_parent_key(
                df, read_parent(key.parent.name), key, "_spelling", like=staged_df
            )
            df = resolved_df.withColumn(
                name, F.coalesce("_spelling", column(name))
            ).drop("_spelling")
        if key.on_orphan == "drop":
            df = keep_matched(df, read_parent(key.parent.name), key.on, like=staged_df)
    return df


def load_table(staged_df: DataFrame, table: Table, target: Namespace) -> DataFrame:
    """Overwrite a typed table and return the published rows.

    Orphans are dropped based on the parent tables already loaded in ``target``. Readers see the
    previous version until the new one is fully written.
    """
    return target.replace(
        table.name,
        apply_foreign_keys(conform_to_schema(staged_df, table), table, target.read),
    )


def _get_completed_versions(target: Namespace, load_id: str) -> dict[str, TableVersion]:
    return {
        name: version
        for name, version in target.versions().items()
        if version.load_id == load_id
    }


def resume_load(
    staged: Tables,
    tables: Sequence[Table],
    target: Namespace,
    should_stop: Callable[[str], bool] = lambda name: False,
    load_id: str = FIRST_LOAD,
) -> bool:
    """Load the tables still pending for this load, in the given order. Return whether all are complete.

    Publishing a table marks it complete and records the ``load_id`` and run number, so a run can be
    interrupted at any point: the next run with the same ID skips completed tables and never sees
    partial writes. Tables published by any other load or job are overwritten; use a unique ID for each
    delivery. ``should_stop`` is called with each table's name just before that table is published.
    """
    completed_versions = _get_completed_versions(target, load_id)
    run_no = 1 + max(
        (version.run_no for version in completed_versions.values()), default=0
    )
    for table in tables:
        if table.name in completed_versions:
            continue
        draft = target.draft(
            table.name,
            apply_foreign_keys(
                conform_to_schema(staged[table.name], table), table, target.read
            ),
        )
        if should_stop(table.name):
            log.info("Run %d stopped with %s unfinished", run_no, table.name)
            return False
        target.publish(replace(draft, load_id=load_id, run_no=run_no))
    return True


def load_progress(
    tables: Iterable[Table], target: Namespace, load_id: str = FIRST_LOAD
) -> DataFrame:
    """Report the row count, non-null converted value count and run number of each table ``resume_load`` completed."""
    completed_versions = _get_completed_versions(target, load_id)

    def summarize_table(table: Table) -> DataFrame:
        n_typed = sum(
            (F.count(column(field.name)) for field in table.converted_fields),
            F.lit(0).cast("bigint"),
        )
        return target.read(table.name).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("n_rows"),
            n_typed.alias("n_typed"),
            F.lit(completed_versions[table.name].run_no)
            .cast("int")
            .alias("written_in_run"),
        )

    empty_df = create_local_df(
        target.spark,
        [],
        "table_name string, n_rows bigint, n_typed bigint, written_in_run int",
    )
    return union_all(
        [
            empty_df,
            *[
                summarize_table(table)
                for table in tables
                if table.name in completed_versions
            ],
        ]
    )


def convert_dates_strictly(
    staged: Tables, tables: Iterable[Table], target: Namespace
) -> DataFrame:
    """Cast date columns and publish each staged table with no invalid dates. Return a report per date column."""
    date_columns = {
        table.name: names
        for table in tables
        if (names := table.columns_of_type(DateType))
    }
    report_df = union_all(
        prepend_literal_columns(
            check_date_column(staged[table], name), table_name=table, column_name=name
        )
        for table, names in date_columns.items()
        for name in names
    )
    checks = report_df.collect()
    rejected_tables = {check.table_name for check in checks if not check.accepted}
    target.replace_all(
        {
            table: staged[table].withColumns(
                {name: strict_date(column(name)) for name in names}
            )
            for table, names in date_columns.items()
            if table not in rejected_tables
        }
    )
    return create_local_df(target.spark, checks, report_df.schema.toDDL())


def drop_empty_columns(staged: Tables, target: Namespace) -> DataFrame:
    """Drop all-null columns and publish the affected tables. Return a report covering every column."""
    report_df = empty_columns(staged)
    report_rows = report_df.collect()
    pruned_dfs: dict[str, DataFrame] = {}
    for row in report_rows:
        if row.dropped:
            pruned_dfs[row.table_name] = pruned_dfs.get(
                row.table_name, staged[row.table_name]
            ).drop(row.column_name)
    if skipped_tables := sorted(
        name for name, df in pruned_dfs.items() if not df.columns
    ):
        log.warning("Not written, because no column is left: %s", skipped_tables)
    target.replace_all({name: df for name, df in pruned_dfs.items() if df.columns})
    return create_local_df(target.spark, report_rows, report_df.schema.toDDL())
