"""Tests for approximate queries, checked against exact results on the largest sample, edge cases and empty input."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfload.operators.sketches import estimate_fraction
from shelfload.queries import estimates
from shelfload.queries.shared_sql import CELLS, DATE_COLUMNS, FOREIGN_KEYS, day
from tests.support import row_multiset, create_duckdb_connection


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, samples, awkward_dir, empty_dir) -> str:
    return {
        "large": str(samples / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def _value_counts(data_dir: str, table: str, column: str) -> Counter:
    counts = create_duckdb_connection(data_dir).sql(
        f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY 1"
    )
    return Counter(dict(counts.fetchall()))


def _compute_column_stats(data_dir: str, agg_exprs: str) -> dict[tuple[str, str], list]:
    rows = create_duckdb_connection(data_dir).sql(
        f"SELECT table_name, column_name, {agg_exprs} FROM ({CELLS}) GROUP BY ALL"
    )
    return {(table, column): stats for table, column, *stats in rows.fetchall()}


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = _compute_column_stats(
        data_dir, "count(cell_text), count(DISTINCT cell_text)"
    )
    rows = estimates.approx_distinct_profile(spark, data_dir).collect()
    assert len(rows) == 31
    for table, column, n_non_null, estimate in rows:
        exact_non_null, exact_distinct = exact.get((table, column), (0, 0))
        assert n_non_null == exact_non_null
        assert estimate == pytest.approx(exact_distinct, rel=0.05)


def test_length_quantiles_are_exact(spark, data_dir):
    exact = _compute_column_stats(
        data_dir, "list_sort(list(length(cell_text)) FILTER (cell_text IS NOT NULL))"
    )
    expected = Counter(
        (*column, pct, len(lengths), lengths[math.ceil(len(lengths) * pct / 100) - 1])
        for column, [lengths] in exact.items()
        for pct in (50, 90, 99)
        if lengths
    )
    assert row_multiset(estimates.approx_length_quantiles(spark, data_dir)) == expected


def test_all_hot_keys_are_reported_and_infrequent_keys_are_excluded(spark, data_dir):
    rows = estimates.approx_hot_keys(spark, data_dir).collect()
    for child, column, _ in FOREIGN_KEYS:
        exact = _value_counts(data_dir, child, column)
        n_non_null = exact.total()
        reported = {
            row.key_value: row
            for row in rows
            if (row.child_table, row.child_column) == (child, column)
        }
        assert {value for value, n in exact.items() if n * 100 >= n_non_null} <= set(
            reported
        )
        for value, row in reported.items():
            assert row.n_filled == n_non_null and exact[value] * 200 >= n_non_null
            assert 0 <= row.approx_rows - exact[value] <= n_non_null / 1000


def test_orphan_screen_reports_only_true_orphans_and_misses_few(
    spark, data_dir, namespace
):
    loans = _value_counts(data_dir, "issued_status", "issued_id")
    orphans = {
        key: n
        for key, n in _value_counts(data_dir, "return_status", "issued_id").items()
        if key not in loans
    }
    reported = dict(
        estimates.approx_orphan_screen(spark, data_dir, namespace.path).collect()
    )
    assert reported.items() <= orphans.items()
    assert len(orphans) - len(reported) <= max(3, len(orphans) / 20)
    assert namespace.read("loan_id_filter").count() <= loans.total() / 3


def test_key_overlap_approximates_exact_union_and_intersection(
    spark, data_dir, namespace
):
    keys = {
        "issued_status": "issued_member_id",
        "members": "member_id",
        "members_next": "member_id",
    }
    ids = {
        table: set(_value_counts(data_dir, table, column))
        for table, column in keys.items()
    }
    rows = estimates.approx_key_overlap(spark, data_dir, namespace.path).collect()
    assert len(rows) == 3 and set(namespace.versions()) == set(keys)
    for a, b, union_size, intersection_size in rows:
        assert a < b and 0 <= intersection_size <= union_size
        assert union_size == pytest.approx(len(ids[a] | ids[b]), rel=0.05)
        assert intersection_size == pytest.approx(
            len(ids[a] & ids[b]), abs=0.05 * union_size
        )


def test_sampled_fractions_are_within_five_standard_errors(spark, data_dir):
    rows = row_multiset(estimates.sampled_quality_estimate(spark, data_dir))
    assert {table for table, *_ in rows} == set(DATE_COLUMNS)
    assert row_multiset(estimates.sampled_quality_estimate(spark, data_dir)) == rows
    for table, n_rows, n_sampled, fraction in rows:
        query = f"SELECT count(*), avg(CAST({day(DATE_COLUMNS[table])} IS NULL AS INT)) FROM {table}"
        [(exact_count, exact_fraction)] = (
            create_duckdb_connection(data_dir).sql(query).fetchall()
        )
        assert n_rows == exact_count
        if n_rows <= 50_000:
            assert (n_sampled, fraction) == (n_rows, pytest.approx(exact_fraction))
        else:
            assert n_sampled == pytest.approx(50_000, rel=0.1)
            assert fraction == pytest.approx(
                exact_fraction,
                abs=5 * math.sqrt(exact_fraction * (1 - exact_fraction) / n_sampled),
            )


def test_partitions_with_same_file_names_are_sampled_independently_regardless_of_base_path(
    spark, tmp_path
):
    table = pa.table(
        {"day": [number // 100 for number in range(6000)], "n": range(6000)}
    )
    results = set()
    for folder in (tmp_path / "here", tmp_path / "some where/else"):
        pq.write_to_dataset(
            table, folder, ["day"], basename_template="part-{i}.parquet"
        )
        results.add(
            estimate_fraction(
                spark.read.parquet(str(folder)), F.col("n") % 100 == 0, sample_size=3000
            ).first()
        )
    [(_, n_sampled, fraction)] = results
    assert n_sampled == pytest.approx(3000, rel=0.05) and 15 < fraction * n_sampled < 45
