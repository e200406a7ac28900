"""Check shuffles and partition counts by forcing small tables through the large-table code paths."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest
from pyspark.sql import DataFrame

from shelfload.lending.tables import LOANS, MEMBERS, RETURNS
from shelfload.models import anomalies, late_returns
from shelfload.operators import constraints, frames, joins
from shelfload.queries import (
    loads,
    loads_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
)
from shelfload.queries.inputs import REPORT_DAY, read_staged
from shelfload.sources.scratch import materialize
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_query_plan,
    settings,
    texts,
)


def _shuffled_columns(df: DataFrame) -> list[set[str]]:
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning",
        get_query_plan(df),
    )
    return [
        set(re.findall(r"(\w+)#", exchange_input)) for exchange_input in exchange_inputs
    ]


def _repartition_keys(df: DataFrame) -> set[str]:
    return set(
        re.findall(
            r"hashpartitioning\((\w+)#.*, 6\), REPARTITION_BY_NUM", get_query_plan(df)
        )
    )


def _join_task_counts(df: DataFrame, key: str) -> set[int]:
    """Return the actual partition counts of the sort-merge joins on `key`, wherever the optimizer placed them."""
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    counts = set()
    while nodes:
        node = nodes.pop()
        nodes += map(node.children().apply, range(node.children().size()))
        if (
            node.nodeName() == "SortMergeJoin"
            and f"{key}#" in node.leftKeys().toString()
        ):
            counts.add(node.outputPartitioning().numPartitions())
    return counts


@pytest.fixture
def loans_for_six_tasks(spark, sample_dir, no_broadcasts, monkeypatch):
    loans_df = read_staged(spark, sample_dir, LOANS)[LOANS.name]
    monkeypatch.setattr(frames, "BYTES_PER_TASK", frames.source_bytes(loans_df) // 6)


def test_loan_scoring_prunes_validation_columns_before_shuffle(
    spark, sample_dir, no_broadcasts
):
    shuffles = _shuffled_columns(
        anomalies._get_valid_loans(read_staged(spark, sample_dir))
    )
    shuffles_after_books_join = [
        columns for columns in shuffles if "issued_id" in columns and "title" in columns
    ]
    assert len(shuffles_after_books_join) == 1
    assert not shuffles_after_books_join[0] & {
        "issued_book_name",
        "catalogue_title",
        "issued_book_isbn",
        "issued_emp_id",
    }


@pytest.mark.parametrize("n_tasks", [5, 10])
def test_loose_key_collisions_scales_partitions_with_input_size(
    spark, monkeypatch, n_tasks
):
    ids = [
        *[f"M{i}" for i in range(200)],
        *["M1"] * 300,
        "m1",
        "M2 ",
        "M3",
        " M4",
        None,
    ]
    members_df = materialize(texts(spark, "member_id", *zip(ids)))
    monkeypatch.setattr(
        frames, "BYTES_PER_TASK", frames.source_bytes(members_df) // n_tasks
    )
    collisions_df = constraints.loose_key_collisions(
        {MEMBERS.name: members_df}, [MEMBERS]
    )
    assert re.findall(
        r"hashpartitioning\(loose_part.*, (\d+)\), (\w+)", get_query_plan(collisions_df)
    ) == [(str(n_tasks), "REPARTITION_BY_NUM")]
    assert_rows_equal(
        collisions_df,
        (MEMBERS.name, "m1", 2, 302, "M1"),
        (MEMBERS.name, "m2", 2, 2, "M2"),
    )


def test_timeline_check_repartitions_by_join_keys(
    spark, sample_dir, loans_for_six_tasks
):
    violations_df = quality.loan_timeline_violations(spark, sample_dir)
    assert _repartition_keys(violations_df) == {"issued_id", "issued_member_id"}
    assert_matches_sql(violations_df, quality_sql.LOAN_TIMELINE_VIOLATIONS, sample_dir)


def test_revenue_report_repartitions_by_join_and_preaggregation_keys(
    spark, sample_dir, loans_for_six_tasks
):
    revenue_df = reports.branch_monthly_revenue(spark, sample_dir)
    assert _repartition_keys(revenue_df) == {
        "issued_id",
        "issued_book_isbn",
        "issued_emp_id",
    }
    assert_matches_sql(revenue_df, reports_sql.BRANCH_MONTHLY_REVENUE, sample_dir)


def test_late_return_labelling_repartitions_by_join_keys(
    spark, sample_dir, loans_for_six_tasks
):
    labelled_df = late_returns._labelled_loans(
        read_staged(spark, sample_dir), REPORT_DAY
    )
    assert _repartition_keys(labelled_df) == {"issued_id", "issued_book_isbn"}


def test_return_date_deduplication_shares_shuffle_with_labelling_join(
    spark, sample_dir, loans_for_six_tasks
):
    labelled_df = late_returns._labelled_loans(
        read_staged(spark, sample_dir), REPORT_DAY
    )
    assert _join_task_counts(labelled_df, "issued_id") == {6}
    assert (
        sum("return_date" in columns for columns in _shuffled_columns(labelled_df)) == 1
    )


def test_overdue_report_repartitions_by_join_keys(
    spark, sample_dir, loans_for_six_tasks
):
    overdue_df = reports.overdue_loans(spark, sample_dir)
    assert _repartition_keys(overdue_df) == {"issued_id", "issued_member_id"}
    assert_matches_sql(overdue_df, reports_sql.OVERDUE_LOANS, sample_dir)


def test_overdue_report_joins_returns_with_requested_partition_count(
    spark, sample_dir, loans_for_six_tasks
):
    assert _join_task_counts(reports.overdue_loans(spark, sample_dir), "issued_id") == {
        6
    }


@pytest.mark.parametrize(
    ("join", "how", "kept"),
    [
        (joins.join_by_key, "inner", ["L1"]),
        (joins.join_by_key, "left_anti", ["L2", None]),
        (joins.lookup, "left_anti", ["L2", None]),
        (joins.lookup, "left_semi", ["L1"]),
    ],
)
def test_join_to_distinct_keys_scales_partitions_with_input_size(
    spark, no_broadcasts, monkeypatch, join, how, kept
):
    loans_df = materialize(texts(spark, "issued_id", ("L1",), ("L2",), (None,)))
    returned_ids_df = texts(
        spark, "issued_id", ("L1",), ("L1",), ("L3",), (None,)
    ).distinct()
    monkeypatch.setattr(frames, "BYTES_PER_TASK", frames.source_bytes(loans_df) // 7)
    joined_df = join(loans_df, returned_ids_df, "issued_id", how)
    assert _join_task_counts(joined_df, "issued_id") == {7}
    assert_rows_equal(joined_df, *zip(kept))


def test_find_missing_keys_shuffles_each_large_side_once(
    spark, no_broadcasts, monkeypatch
):
    returns_df = materialize(
        texts(spark, "issued_id", *[("L1",), ("L2",)] * 200, ("L3",), (None,), (None,))
    )
    monkeypatch.setattr(frames, "BYTES_PER_TASK", frames.source_bytes(returns_df) // 7)
    missing_df = joins.find_missing_keys(
        returns_df, texts(spark, "issued_id", ("L1",), (None,)), ["issued_id"]
    )
    assert _join_task_counts(missing_df, "issued_id") == {7}
    assert get_query_plan(missing_df).count("REPARTITION_BY_NUM") == 2
    assert_rows_equal(missing_df, ("L2",), ("L3",), (None,))


def test_refresh_loose_keys_samples_each_staged_table_once(
    spark, sample_dir, loans_for_six_tasks, monkeypatch
):
    def draw_sample_spy(df: DataFrame) -> tuple[DataFrame, float]:
        sampled_files.append(" ".join(df.inputFiles()))
        return original_draw_sample(df)

    sampled_files = []
    original_draw_sample = joins._draw_sample
    monkeypatch.setattr(joins, "_draw_sample", draw_sample_spy)
    assert_matches_sql(
        loads.refresh_loose_keys(spark, sample_dir),
        loads_sql.REFRESH_LOOSE_KEYS,
        sample_dir,
    )
    assert [
        sum(f"/{table.name}.parquet" in files for files in sampled_files)
        for table in (LOANS, RETURNS)
    ] == [1, 1]


def test_flag_orphans_avoids_shuffle_with_large_parent_and_few_orphans(spark):
    ids = [sha256(bytes(i)).hexdigest() for i in range(2000)]
    parents = {MEMBERS.name: materialize(texts(spark, "member_id", *zip(ids), (None,)))}
    expected = [
        ("L1", ids[0], False),
        ("L2", "unknown", True),
        ("L2", "unknown", True),
        ("L3", None, False),
    ]
    staged_df = materialize(
        texts(spark, "issued_id issued_member_id", *[row[:2] for row in expected])
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        loans_df = staged_df.dropna(subset=["issued_id"])
        flagged_df = constraints.flag_orphans(
            loans_df, [LOANS.key_to(MEMBERS)], parents, "orphan", like=staged_df
        )
        assert not _shuffled_columns(flagged_df)
        assert_rows_equal(flagged_df, *expected)
