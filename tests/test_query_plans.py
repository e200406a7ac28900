"""Tests for physical plan properties that determine whether jobs scale to very large tables."""

from __future__ import annotations

import re

import pytest

from shelfload.lending.tables import LOANS
from shelfload.operators import csv_checks
from shelfload.operators.conform import get_unambiguous_rows
from shelfload.queries import csv_files, estimates, keys, profiles, quality, reports
from shelfload.sources.parquet import read_table
from tests.support import get_query_plan


def _columns_read(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    "job",
    [
        keys.key_coverage,
        keys.fk_violations,
        keys.pk_violations,
        keys.orphan_return_keys,
    ],
)
def test_key_checks_read_one_column_per_scan(spark, sample_dir, job):
    assert {
        len(columns)
        for columns in _columns_read(get_query_plan(job(spark, sample_dir)))
    } == {1}


@pytest.mark.parametrize(
    "job",
    [
        profiles.table_profile,
        profiles.fk_discovery,
        profiles.key_discovery,
        profiles.dependency_discovery,
    ],
)
def test_profiles_scan_each_table_once(spark, sample_dir, job):
    assert len(_columns_read(get_query_plan(job(spark, sample_dir)))) == 6


@pytest.mark.parametrize("job", [profiles.null_counts, keys.length_violations])
def test_null_and_length_checks_shuffle_only_global_aggregates(spark, sample_dir, job):
    assert "hashpartitioning" not in get_query_plan(job(spark, sample_dir))


@pytest.mark.parametrize(
    "job", [estimates.approx_distinct_profile, estimates.approx_hot_keys]
)
def test_sketches_merge_in_two_stages_without_shuffling_values_or_coalescing_scan(
    spark, sample_dir, job
):
    plan = get_query_plan(job(spark, sample_dir))
    shuffle_keys = set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"hashpartitioning\((.*?)\)", plan)))
    )
    assert (
        shuffle_keys - {"table_name", "column_name", "0"} == {"_task_group"}
        and "Coalesce" not in plan
    )


@pytest.mark.parametrize(
    "job",
    [
        profiles.frequent_values,
        reports.top_books_per_category,
        csv_files.inspect_folder,
    ],
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, no_broadcasts, job):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(job(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        quality.near_duplicate_members,
        quality.repair_loan_isbns,
        quality.loan_id_gaps,
        reports.loan_price_as_of,
        reports.loan_ledger,
        csv_files.column_widths,
    ],
)
def test_large_inputs_use_equi_joins_without_broadcasts_or_python_udfs(
    spark, sample_dir, no_broadcasts, job
):
    assert not re.findall(
        "Broadcast|Cartesian|Python|Pandas", get_query_plan(job(spark, sample_dir))
    )


def test_preview_limit_is_applied_before_shuffle(
    spark, sample_dir, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(csv_checks, "materialize", lambda df: df)
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_query_plan(csv_files.preview_files(spark, sample_dir)),
    )


def test_only_rows_with_duplicate_keys_are_sorted_and_compared(spark, sample_dir):
    plan = get_query_plan(
        get_unambiguous_rows(read_table(spark, sample_dir, LOANS.name), LOANS)
    ).partition("\n\n")[0]
    unique_keys_plan, _, duplicate_keys_plan = plan.partition("SortAggregate")
    assert "LeftAnti" in unique_keys_plan and "Sort" not in unique_keys_plan
    assert re.search("Join .*|Scan .*", duplicate_keys_plan)[0].startswith(
        "Join LeftSemi"
    )


def test_inference_losses_unquotes_and_matches_each_cell_once(spark, sample_dir):
    plan_nodes = get_query_plan(csv_files.inference_losses(spark, sample_dir)).split(
        "\n\n"
    )
    assert [
        sum(pattern in node for node in plan_nodes)
        for pattern in ("true|false", "#N/A")
    ] == [1, 1]
