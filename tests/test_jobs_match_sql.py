"""Check that every job with an exact expected result matches its reference SQL in DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from shelfload.queries.listing import list_jobs
from tests.support import assert_matches_sql

JOBS = list_jobs()
SQL_BY_JOB = {
    name: sql
    for name, job in JOBS.items()
    if find_spec(module := f"{job.__module__}_sql")
    and (sql := getattr(import_module(module), name.upper(), None))
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample_dir, awkward_dir, empty_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since each uses only about one core.

    Broadcast joins are disabled for the edge-case dataset so that it exercises the large-table code paths.
    """
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    setups = {
        "sample": (spark, sample_dir),
        "awkward": (no_broadcast_session, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def assert_job_matches_sql(name: str, tables: str) -> None:
        session, data_dir = setups[tables]
        assert_matches_sql(JOBS[name](session, data_dir), SQL_BY_JOB[name], data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(assert_job_matches_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_JOB)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
