"""Tests for streaming job output after each micro-batch, including restarts and crash recovery."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfload import Field, ForeignKey, Namespace, Table
from shelfload.operators import joins
from shelfload.operators.frames import source_bytes
from shelfload.plans.load import resume_load
from shelfload.sources import buckets
from shelfload.sources.change_log import without_flagged_keys
from shelfload.sources.scratch import materialize
from shelfload.streaming import batches, loads, monitors
from shelfload.streaming.batches import StreamTarget
from shelfload.streaming.replay import replay, read_parquet_stream
from tests.support import (
    assert_rows_equal,
    fail_on_read,
    get_parquet_mtimes,
    get_query_plan,
    settings,
    texts,
)

CARD = Table("card", (Field.text("card_id"), Field.date("since")), ("card_id",))
VISIT = Table(
    "visit",
    (Field.text("visit_id"), Field.text("card")),
    ("visit_id",),
    (ForeignKey(("card",), CARD),),
)


class StreamHarness:
    """Appends rows to a job's input streams and restarts the job from persisted state only to process them."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        start_query: Callable[..., StreamingQuery],
        *columns: str,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.start = start_query
        self.columns = columns

    def deliver(self, *rows_per_stream: Sequence[tuple]) -> None:
        for i, rows in enumerate(rows_per_stream):
            texts(self.spark, self.columns[i], *rows).write.parquet(
                f"{self.folder}/in{i}", mode="append"
            )
        self.restart()

    def restart(self) -> None:
        schema_dfs = [texts(self.spark, column_names) for column_names in self.columns]
        streams = [
            read_parquet_stream(schema_df, f"{self.folder}/in{i}")
            for i, schema_df in enumerate(schema_dfs)
        ]
        self.start(
            *streams, StreamTarget(Namespace(self.spark, f"{self.folder}/out"))
        ).awaitTermination()

    def read(self, table: str) -> DataFrame:
        return Namespace(self.spark, f"{self.folder}/out").read(table)

    def n_rows_written(self, table: str) -> int:
        """Return the total row count across all files ever written for a table."""
        return sum(
            pq.read_metadata(path).num_rows
            for path in get_parquet_mtimes(self.folder / "out" / table)
        )


@pytest.fixture(autouse=True)
def several_buckets(monkeypatch):
    monkeypatch.setattr(buckets, "estimated_bytes", lambda df: 3 * buckets.BUCKET_BYTES)


@pytest.fixture
def n_searched(monkeypatch) -> list[int]:
    """Record the row count of each DataFrame scanned for hot keys."""
    row_counts = []
    original_hot_hashes = joins._hot_hashes
    monkeypatch.setattr(
        joins,
        "_hot_hashes",
        lambda df, key: row_counts.append(df.count()) or original_hot_hashes(df, key),
    )
    return row_counts


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_crash_recovery_loads_rows_exactly_once(
    spark, tmp_path, monkeypatch, published
):
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda df, target: loads.load_new_rows(df, CARD, target),
        "card_id since",
    )
    harness.deliver([("C1", "2024-1-5"), (None, "junk")])
    original_publish = Namespace.publish

    def simulate_crash(*args, **kwargs):
        if published:
            original_publish(*args, **kwargs)
        raise OSError("power cut")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patched.setattr(Namespace, "publish", simulate_crash)
        harness.deliver(
            [("C1", "2024-1-5"), ("C2", None), ("C2", None), (None, "junk")]
        )
    harness.restart()
    harness.deliver([("C2", None), ("C1", "2024-01-05")])

    assert_rows_equal(
        harness.read(CARD.name),
        ("C1", date(2024, 1, 5)),
        ("C1", date(2024, 1, 5)),
        ("C2", None),
    )
    assert_rows_equal(harness.read(loads.QUARANTINE), (None, "junk"), (None, "junk"))


def test_stream_appends_to_batch_loaded_table(spark, tmp_path):
    staged = {CARD.name: texts(spark, "card_id since", ("C1", None))}
    resume_load(staged, [CARD], Namespace(spark, f"{tmp_path}/out"))
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda df, target: loads.load_new_rows(df, CARD, target),
        "card_id since",
    )
    harness.deliver([("C2", None)])
    assert_rows_equal(harness.read(CARD.name), ("C1", None), ("C2", None))


def test_replay_processes_all_rows_in_multiple_batches_and_preserves_spark_conf(spark):
    cards = [(f"C{i}", None) for i in range(30)]
    conf_before = spark.conf.getAll
    output = replay(
        [texts(spark, "card_id since", *cards)],
        partial(loads.load_new_rows, table=CARD),
    )
    assert_rows_equal(output.read(CARD.name), *cards)
    assert output.versions()[CARD.name].batch_id == 2
    assert spark.conf.getAll == conf_before


def test_child_rows_are_buffered_until_parent_arrives(spark, tmp_path):
    def start_query(
        visits_df: DataFrame, cards_df: DataFrame, target: StreamTarget
    ) -> StreamingQuery:
        return loads.load_when_parent_arrives(
            visits_df, cards_df, VISIT, VISIT.key_to(CARD), target
        )

    harness = StreamHarness(spark, tmp_path, start_query, "visit_id card", "card_id")
    harness.deliver(
        [("V1", "late"), ("V1", "late"), ("V2", None), ("V3", "never")],
        [("early",), (None,)],
    )
    assert_rows_equal(harness.read(VISIT.name))
    harness.deliver([("V4", "early")], [("late",), ("late",)])
    harness.deliver([], [("late",), ("early",)])
    assert_rows_equal(
        harness.read(VISIT.name), ("V1", "late"), ("V1", "late"), ("V4", "early")
    )
    assert_rows_equal(harness.read(loads.WAITING), ("V2", None), ("V3", "never"))


def test_batch_includes_only_keys_that_block_or_release_rows(
    spark, tmp_path, monkeypatch
):
    def start_query(
        visits_df: DataFrame, cards_df: DataFrame, target: StreamTarget
    ) -> StreamingQuery:
        return loads.load_when_parent_arrives(
            visits_df, cards_df, VISIT, VISIT.key_to(CARD), target
        )

    @contextmanager
    def cache_and_record_size(batch_df: DataFrame) -> Iterator[DataFrame]:
        with original_cached(batch_df):
            batch_sizes.append(batch_df.count())
            yield batch_df

    batch_sizes, original_cached = [], batches.cached
    monkeypatch.setattr(batches, "cached", cache_and_record_size)
    harness = StreamHarness(spark, tmp_path, start_query, "visit_id card", "card_id")
    harness.deliver(
        [("V1", "C1"), ("V2", "late"), ("V3", None)], [(f"C{i}",) for i in range(100)]
    )
    harness.deliver(
        [("V4", "C2"), ("V5", "late")], [("late",), ("C3",), ("unused",), (None,)]
    )
    assert batch_sizes == [3 + 1, 2 + 1]
    assert_rows_equal(
        harness.read(VISIT.name),
        ("V1", "C1"),
        ("V2", "late"),
        ("V4", "C2"),
        ("V5", "late"),
    )
    assert_rows_equal(harness.read(loads.WAITING), ("V3", None))


@pytest.mark.parametrize("compacted", [False, True], ids=["as appended", "compacted"])
def test_release_scans_only_potentially_skewed_rows_for_hot_keys(
    spark, tmp_path, monkeypatch, no_broadcasts, n_searched, compacted
):
    def start_query(
        visits_df: DataFrame, cards_df: DataFrame, target: StreamTarget
    ) -> StreamingQuery:
        return loads.load_when_parent_arrives(
            visits_df, cards_df, VISIT, VISIT.key_to(CARD), target
        )

    monkeypatch.setattr(loads, "CROWDED_ROWS", 5)
    hot_key_rows = [("V", "hot")] * 6
    late_parent_rows = [("V1", "late"), ("V1", "late"), (None, "")]
    null_key_row = (None, None)
    harness = StreamHarness(spark, tmp_path, start_query, "visit_id card", "card_id")
    harness.deliver([*hot_key_rows, *late_parent_rows, null_key_row], [(None,)])
    if compacted:
        Namespace(spark, f"{tmp_path}/out").compact(loads.WAITING)
    n_searched.clear()
    harness.deliver([], [("late",), ("late",), ("",)])
    assert sum(n_searched) == (10 if compacted else 6)
    assert_rows_equal(harness.read(VISIT.name), *late_parent_rows)
    assert_rows_equal(harness.read(loads.WAITING), *hot_key_rows, null_key_row)


def test_tombstone_filter_is_pushed_down_unless_table_was_created_without_it(
    spark, tmp_path
):
    def start_query(
        visits_df: DataFrame, cards_df: DataFrame, target: StreamTarget
    ) -> StreamingQuery:
        return loads.load_when_parent_arrives(
            visits_df, cards_df, VISIT, VISIT.key_to(CARD), target
        )

    harness = StreamHarness(spark, tmp_path, start_query, "visit_id card", "card_id")
    namespace = Namespace(spark, f"{tmp_path}/out")
    harness.deliver([("V1", "late"), ("V2", "never")], [])
    assert "PushedFilters: [IsNull(_released)]" in get_query_plan(
        harness.read(loads.WAITING)
    )
    unfiltered_query = without_flagged_keys(VISIT.columns, ["card"], "_released")
    namespace.publish(
        replace(namespace.versions()[loads.WAITING], query=unfiltered_query)
    )
    harness.deliver([], [("late",)])
    assert_rows_equal(harness.read(loads.WAITING), ("V2", "never"))


def test_replay_scales_state_partitions_with_input_size(spark, monkeypatch):
    cards = [(f"C{i}", None) for i in range(30)]
    materialized_df = materialize(texts(spark, "card_id since", *cards))
    monkeypatch.setattr(
        "shelfload.streaming.replay.MAX_BYTES_PER_PARTITION",
        source_bytes(materialized_df) // 5,
    )
    output = replay(
        [materialized_df], partial(loads.load_new_rows, table=CARD), n_deliveries=1
    )
    assert (
        len(
            list(
                Path(output.path.removeprefix("file:")).glob("_progress/state/0/[0-9]*")
            )
        )
        == 5
    )
    assert_rows_equal(output.read(CARD.name), *cards)


def test_late_update_does_not_overwrite_newer_record(spark, tmp_path):
    def start_query(updates_df: DataFrame, target: StreamTarget) -> StreamingQuery:
        return loads.keep_latest(updates_df, CARD, ["sent"], target)

    harness = StreamHarness(spark, tmp_path, start_query, "card_id since sent")
    harness.deliver([("C1", None, "2"), ("C2", None, "1"), ("C3", None, "1")])
    harness.deliver(
        [("C1", "2020-1-1", "1"), ("C2", "2024-1-5", "3"), (None, None, "4")]
    )
    assert_rows_equal(
        harness.read(CARD.name),
        ("C1", None, "2"),
        ("C2", date(2024, 1, 5), "3"),
        ("C3", None, "1"),
    )


def test_alert_is_upserted_in_same_batch_as_duplicate_key(spark, tmp_path):
    def start_query(cards_df: DataFrame, target: StreamTarget) -> StreamingQuery:
        return monitors.alert_on_repeated_keys(cards_df, CARD, target)

    harness = StreamHarness(spark, tmp_path, start_query, "card_id since")
    harness.deliver([("C1", None), ("C2", "a"), (None, "a"), (None, "a")])
    assert_rows_equal(harness.read(monitors.ALERTS))
    harness.deliver([("C1", None), ("C2", "b"), ("C3", "a")])
    assert_rows_equal(
        harness.read(monitors.ALERTS), ("C1", 2, 1, "resend"), ("C2", 2, 2, "conflict")
    )
    harness.deliver([("C1", ""), ("C1", None)])
    assert_rows_equal(
        harness.read(monitors.ALERTS),
        ("C1", 4, 2, "conflict"),
        ("C2", 2, 2, "conflict"),
    )


@pytest.mark.parametrize("table", [CARD.name, monitors.ALERTS, loads.WAITING])
def test_small_batch_avoids_write_amplification_on_large_table(spark, tmp_path, table):
    def start_query(
        cards_df: DataFrame, visits_df: DataFrame, target: StreamTarget
    ) -> StreamingQuery:
        jobs = {
            CARD.name: partial(loads.keep_latest, cards_df, CARD, ["sent"]),
            monitors.ALERTS: partial(monitors.alert_on_repeated_keys, cards_df, CARD),
            loads.WAITING: partial(
                loads.load_when_parent_arrives,
                visits_df,
                cards_df,
                VISIT,
                VISIT.key_to(CARD),
            ),
        }
        return jobs[table](target)

    harness = StreamHarness(
        spark, tmp_path, start_query, "card_id since sent", "visit_id card"
    )
    harness.deliver(
        [(f"old {i}", None, "1") for i in range(500)] * 2,
        [("V", f"new {i}") for i in range(500)],
    )
    Namespace(spark, f"{tmp_path}/out").compact(table)
    n_before = harness.n_rows_written(table)
    harness.deliver([(f"new {i}", None, "2") for i in range(30)] * 2, [])
    assert harness.n_rows_written(table) - n_before == 30
    assert harness.read(table).count() == (470 if table == loads.WAITING else 530)


def test_key_violations_are_counted_after_every_batch(spark, tmp_path):
    parents = {CARD.name: texts(spark, "card_id", ("C1",), ("C1",))}

    def start_query(visits_df: DataFrame, target: StreamTarget) -> StreamingQuery:
        return monitors.count_key_violations(
            visits_df, VISIT, "day", {"n_unknown": VISIT.key_to(CARD)}, parents, target
        )

    harness = StreamHarness(spark, tmp_path, start_query, "visit_id card day")
    harness.deliver([("V1", "C1", "Mon"), (None, None, None)])
    assert_rows_equal(
        harness.read(monitors.KEY_QUALITY), ("Mon", 1, 0, 0), (None, 1, 1, 0)
    )
    parents[CARD.name] = fail_on_read(parents[CARD.name])
    harness.deliver([("V2", "c1", None), ("V3", "C1", "Mon")])
    assert_rows_equal(
        harness.read(monitors.KEY_QUALITY), ("Mon", 2, 0, 0), (None, 2, 1, 1)
    )


def test_single_and_composite_key_violations_are_counted_without_hot_key_scan(
    spark, tmp_path, no_broadcasts, n_searched
):
    desk = Table(
        "desk", (Field.text("room"), Field.text("desk_no")), ("room", "desk_no")
    )
    fk_checks = {
        "n_card": ForeignKey(("card",), CARD),
        "n_desk": ForeignKey(desk.primary_key, desk),
    }
    visit = Table(
        "visit",
        VISIT.fields + desk.fields,
        VISIT.primary_key,
        tuple(fk_checks.values()),
    )
    parents = {
        CARD.name: texts(spark, "card_id", ("a",), ("a",), (None,)),
        desk.name: texts(spark, desk.columns, ("b", ""), ("a", None)),
    }

    def start_query(visits_df: DataFrame, target: StreamTarget) -> StreamingQuery:
        return monitors.count_key_violations(
            visits_df, visit, "day", fk_checks, parents, target
        )

    harness = StreamHarness(
        spark, tmp_path, start_query, "visit_id card room desk_no day"
    )
    valid_row = ("V1", "a", "b", "", "Mon")
    swapped_keys_row = ("V1", "b", "a", "", "Mon")
    harness.deliver(
        [valid_row, *[swapped_keys_row] * 50, (None, "", "c", None, None), (None,) * 5]
    )
    assert_rows_equal(
        harness.read(monitors.KEY_QUALITY), ("Mon", 51, 0, 50, 50), (None, 2, 2, 1, 0)
    )
    assert sum(n_searched) == 0


@pytest.mark.parametrize(
    "decompression, earlier, later",
    [
        (4, "BroadcastHashJoin", "HashAggregate"),
        (1000, "HashAggregate", "SortMergeJoin"),
    ],
    ids=["filtered before a count", "counted before a shuffled join"],
)
def test_unknown_key_lookup_never_shuffles_unaggregated_rows(
    spark, tmp_path, monkeypatch, decompression, earlier, later
):
    def start_query(visits_df: DataFrame, target: StreamTarget) -> StreamingQuery:
        return monitors.count_key_violations(
            visits_df, VISIT, "day", {"n_unknown": VISIT.key_to(CARD)}, parents, target
        )

    def lookup_and_record_plan(*args, **kwargs) -> DataFrame:
        joined_df = joins.lookup(*args, **kwargs)
        plans.append(get_query_plan(joined_df))
        return joined_df

    plans = []
    parents = {CARD.name: texts(spark, "card_id", ("C1",))}
    monkeypatch.setattr(monitors, "lookup", lookup_and_record_plan)
    monkeypatch.setattr(joins, "DECOMPRESSION", decompression)
    harness = StreamHarness(spark, tmp_path, start_query, "visit_id card day")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        harness.deliver(
            [*[(f"V{i}", "C1", "Mon") for i in range(5000)], ("V", "C2", "Mon")]
        )
    [plan] = plans
    assert plan.index(later) < plan.index(earlier)
    assert_rows_equal(harness.read(monitors.KEY_QUALITY), ("Mon", 5001, 0, 1))


def test_error_budget_usage_accumulates_across_batches(spark, tmp_path):
    files_df = texts(
        spark, "file_path header_text", ("t.csv", "a,b"), ("zero.csv", None)
    )

    def start_query(records_df: DataFrame, target: StreamTarget) -> StreamingQuery:
        return loads.stage_records(files_df, records_df, target, error_budget=1)

    harness = StreamHarness(
        spark, tmp_path, start_query, "record_id file_path record_text"
    )
    harness.deliver(
        [("1", "t.csv", "short"), ("2", "t.csv", ""), ("3", "zero.csv", "")]
    )
    assert_rows_equal(harness.read(loads.BUDGETS), ("t.csv", 0, 1, 1, False))
    harness.deliver([("4", "t.csv", '"open'), ("5", "t.csv", '"x,y",')])
    assert_rows_equal(harness.read(loads.BUDGETS), ("t.csv", 1, 2, 1, True))
    assert_rows_equal(
        harness.read(loads.QUARANTINE).select("record_text"), ("short",), ('"open',)
    )
    assert [row["values"] for row in harness.read(loads.STAGING).collect()] == [
        ["x,y", None]
    ]
