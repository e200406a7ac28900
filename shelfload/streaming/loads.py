"""Stage, load and merge streaming rows. Results are independent of arrival order and batch boundaries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfload.concurrency import run_concurrently
from shelfload.declarations import ForeignKey, Table
from shelfload.operators.conform import conform_to_schema, with_typed_keys
from shelfload.operators.frames import all_not_null, column
from shelfload.operators.joins import lookup, materialize_for_broadcast
from shelfload.operators.rows import merge_counts, latest_rows
from shelfload.plans.stage import ERROR_BUDGET, draft_accepted
from shelfload.sources.buckets import AffectedBuckets
from shelfload.sources.change_log import (
    draft_changes,
    latest_per_key,
    without_flagged_keys,
)
from shelfload.sources.delivery import Delivery, get_valid_headers
from shelfload.sources.namespace import TableVersion
from shelfload.sources.scratch import materialize_and_count, release
from shelfload.streaming.batches import StreamTarget, cached, running_group_counts

STAGING = "staging"
QUARANTINE = "quarantine"
BUDGETS = "budgets"
WAITING = "waiting"
# Hot key threshold: fewer pending rows than this cannot skew a task, even if they all share one key.
CROWDED_ROWS = 10_000


def _count_records(delivery: Delivery, rejected_df: DataFrame) -> DataFrame:
    """Return n_staged, n_rejected and n_blank for each file with a header and records, without reparsing."""
    is_blank = F.col("record_text") == ""
    per_file = delivery.records.groupBy("file_path")
    totals = per_file.agg(
        F.count("*").alias("n_records"), F.count_if(is_blank).alias("n_blank")
    )
    rejected_counts = rejected_df.groupBy("file_path").agg(
        F.count("*").alias("n_rejected")
    )
    n_staged = F.col("n_records") - F.col("n_rejected") - F.col("n_blank")
    counts = (
        totals.join(get_valid_headers(delivery.files), "file_path")
        .join(rejected_counts, "file_path", "left")
        .fillna(0)
    )
    return counts.select(
        "file_path", n_staged.alias("n_staged"), "n_rejected", "n_blank"
    )


def stage_records(
    files: DataFrame,
    records: DataFrame,
    target: StreamTarget,
    error_budget: int = ERROR_BUDGET,
) -> StreamingQuery:
    """Append a stream of CSV records to ``staging`` or ``quarantine``, both partitioned by file.

    ``budgets`` holds the running counts per file. Staging continues when a file exceeds its error budget.
    """
    namespace = target.namespace

    def write_budgets(counts: DataFrame) -> TableVersion:
        buckets = AffectedBuckets(namespace, BUDGETS, counts, ["file_path"])
        totals = merge_counts(buckets.rows, counts, "file_path")
        return buckets.draft(
            totals.withColumn("over_budget", F.col("n_rejected") > error_budget)
        )

    def write_batch(batch_df: DataFrame) -> list[TableVersion]:
        delivery = Delivery(files, batch_df)
        staging_version, malformed_df = draft_accepted(delivery, namespace, STAGING)
        quarantine_version, budgets_version = run_concurrently(
            namespace.spark,
            partial(
                namespace.draft,
                QUARANTINE,
                malformed_df.drop("expected_fields"),
                partition_by="file_key",
            ),
            partial(write_budgets, _count_records(delivery, malformed_df)),
        )
        return [
            namespace.appended(staging_version),
            namespace.appended(quarantine_version),
            budgets_version,
        ]

    return target.start(records, write_batch)


def load_new_rows(
    staged: DataFrame, table: Table, target: StreamTarget
) -> StreamingQuery:
    """Deduplicate staged rows across all batches and append them to the typed table.

    Rows with a null in the primary key go to ``quarantine`` unchanged, including duplicates.
    """
    namespace = target.namespace
    has_key = all_not_null(table.primary_key)
    deduped_df = (
        running_group_counts(staged.where(has_key), staged.columns)
        .where("is_new")
        .select(*map(column, staged.columns))
    )

    def write_batch(batch_df: DataFrame) -> list[TableVersion]:
        new_rows = {
            table.name: conform_to_schema(batch_df.where(has_key), table),
            QUARANTINE: batch_df.where(~has_key),
        }
        return [
            namespace.appended(version) for version in namespace.draft_all(new_rows)
        ]

    return target.start(
        deduped_df.unionByName(staged.where(~has_key)), write_batch, stateful=True
    )


def load_when_parent_arrives(
    children: DataFrame,
    parents: DataFrame,
    table: Table,
    key: ForeignKey,
    target: StreamTarget,
) -> StreamingQuery:
    """Append staged child rows to the typed table, buffering them in ``waiting`` until their parent arrives.

    The state store tracks which keys have a parent and whether a child arrived first. Each batch looks up
    the state of the keys it receives from either stream, so it never has to scan earlier parents.
    Only keys that buffer or release rows are emitted; a child with any other key already has a parent.
    Pending rows are read only when a batch releases some, and released keys get tombstones to avoid a rewrite.
    The state also counts pending rows per key, so hot key detection covers only rows flagged ``_crowded``.
    """
    namespace = target.namespace
    children = conform_to_schema(children, table)
    key_events = children.select(
        *map(column, key.columns), F.lit(False).alias("by_parent")
    ).union(
        with_typed_keys(parents, key.parent).select(
            *map(column, key.parent.primary_key), F.lit(True)
        )
    )
    parent_is_new = F.min(F.when(F.col("by_parent"), F.col("_seen"))) == F.max("_seen")
    key_state = running_group_counts(
        key_events,
        key.columns,
        F.bool_or("by_parent").alias("_known"),
        parent_is_new.alias("_arrived"),
    )
    has_key = all_not_null(key.columns)
    releases_rows = F.col("_arrived") & ~F.col("is_new")
    keys_to_emit = key_state.where(has_key & (~F.col("_known") | releases_rows))
    is_hot_key = F.col("n_rows") >= CROWDED_ROWS
    key_updates = keys_to_emit.select(
        *key.columns, F.col("_known").alias("_released"), is_hot_key.alias("_crowded")
    )
    is_child = F.isnull("_released")
    is_release = F.col("_released")

    def build_pending_query() -> str:
        query = without_flagged_keys(table.columns, key.columns, "_released")
        version = namespace.versions().get(WAITING)
        # The filter only keeps tombstones out of the join. A table created without it keeps its original query.
        return (
            query
            if version and version.query == query
            else f"{query} WHERE _released IS NULL"
        )

    def flag_pending_rows(batch_df: DataFrame) -> DataFrame:
        unmatched_keys = materialize_for_broadcast(
            batch_df.where(~is_release).select(*key.columns, "_crowded")
        )
        child_df = lookup(
            batch_df.where(is_child).drop("_released", "_crowded"),
            unmatched_keys,
            key.columns,
        )
        return child_df.withColumn("_waits", F.isnotnull("_crowded") | ~has_key).fillna(
            False, "_crowded"
        )

    def write_released_rows(releases_df: DataFrame) -> TableVersion | None:
        released_keys, n_keys = materialize_and_count(releases_df.select(*key.columns))
        version = None
        if n_keys:
            # A key is released only once, so earlier tombstones cannot apply to these rows.
            change_log = namespace.scan(
                replace(
                    namespace.versions()[WAITING], schema=releases_df.schema, query=None
                )
            )
            pending_df = change_log.where(is_child).drop("_released")
            # Compaction drops the flag, so compacted rows may also have hot keys.
            hot_key_df = pending_df.where(F.col("_crowded") | F.isnull("_crowded"))
            released_df = lookup(
                pending_df.drop("_crowded"),
                released_keys,
                key.columns,
                "left_semi",
                like=hot_key_df,
            )
            version = namespace.draft(table.name, released_df)
        release(released_keys)
        return version

    def write_incoming_rows(batch_df: DataFrame) -> list[TableVersion]:
        with cached(flag_pending_rows(batch_df)) as child_df:
            matched_df, pending_df = (
                child_df.where(F.col("_waits") == is_pending).drop("_waits")
                for is_pending in (False, True)
            )
            changes_df = pending_df.unionByName(
                batch_df.where(is_release), allowMissingColumns=True
            )
            return run_concurrently(
                namespace.spark,
                partial(namespace.draft, table.name, matched_df.drop("_crowded")),
                partial(
                    draft_changes, namespace, WAITING, changes_df, build_pending_query()
                ),
            )

    def write_batch(batch_df: DataFrame) -> list[TableVersion]:
        (matched_version, pending_version), released_version = run_concurrently(
            namespace.spark,
            partial(write_incoming_rows, batch_df),
            partial(write_released_rows, batch_df.where(is_release)),
        )
        return [
            namespace.appended(matched_version.added_to(released_version)),
            pending_version,
        ]

    return target.start(
        children.unionByName(key_updates, allowMissingColumns=True),
        write_batch,
        stateful=True,
    )


def keep_latest(
    updates: DataFrame, table: Table, order_by: Sequence[str], target: StreamTarget
) -> StreamingQuery:
    """Upsert staged updates into a typed table, keeping the latest row per key according to ``order_by``.

    The ordering columns are stored with each row, so a late or resent update never overwrites a newer one.
    Each batch appends its latest update per key without reading the table.
    """
    key = table.primary_key
    snapshot_query = latest_per_key([*table.columns, *order_by], key, order_by)

    def write_batch(batch_df: DataFrame) -> list[TableVersion]:
        latest_df = latest_rows(
            conform_to_schema(batch_df, table, also=order_by), key, order_by
        )
        return [draft_changes(target.namespace, table.name, latest_df, snapshot_query)]

    return target.start(updates, write_batch)
