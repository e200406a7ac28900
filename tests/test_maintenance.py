"""Changes to published tables: what they touch, and that they can be stopped and repeated."""

from __future__ import annotations

import math
import shutil
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from shelfload import Namespace, refresh
from shelfload.concurrency import map_concurrently
from shelfload.lending.tables import BOOKS, LIBRARY, MEMBERS
from shelfload.operators.conform import conform_to_schema
from shelfload.plans import maintain
from shelfload.plans.load import load_table
from shelfload.queries import loads, loads_sql, maintenance, maintenance_sql
from shelfload.queries.inputs import (
    BOOK_UPDATES,
    MEMBERS_NEXT,
    UPDATE_ORDER,
    read_staged,
)
from shelfload.sources import buckets
from shelfload.sources.namespace import LayoutError
from shelfload.sources.parquet import read_table
from tests.made_up_data import make_dirty_library, make_clean_library, write_data_folder
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    row_multiset,
    fail_on_read,
    create_duckdb_connection,
    texts,
)


def test_a_stopped_refresh_leaves_the_first_export(spark, awkward_dir, namespace):
    load_table(read_table(spark, awkward_dir, MEMBERS.name), MEMBERS, namespace)
    with pytest.raises(PySparkException, match="lost input"):
        load_table(
            fail_on_read(read_table(spark, awkward_dir, MEMBERS_NEXT)),
            MEMBERS,
            namespace,
        )
    assert_matches_sql(
        namespace.read(MEMBERS.name), loads_sql.LOAD_MEMBERS, awkward_dir
    )


def test_a_merge_into_buckets_can_be_stopped_and_repeated(
    spark, awkward_dir, namespace, monkeypatch
):
    monkeypatch.setattr(
        buckets, "estimated_bytes", lambda rows: 3 * buckets.BUCKET_BYTES
    )
    merged = maintenance.books_upsert(spark, awkward_dir, namespace.path)
    assert_matches_sql(merged, maintenance_sql.BOOKS_UPSERT, awkward_dir)
    expected = row_multiset(merged.drop("merge_action"))

    updates = conform_to_schema(
        read_table(spark, awkward_dir, BOOK_UPDATES), BOOKS, also=UPDATE_ORDER
    )
    with pytest.raises(PySparkException, match="lost input"):
        maintain.merge_updates(fail_on_read(updates), BOOKS, UPDATE_ORDER, namespace)
    assert row_multiset(namespace.read(BOOKS.name)) == expected
    maintain.merge_updates(updates, BOOKS, UPDATE_ORDER, namespace)
    assert row_multiset(namespace.read(BOOKS.name)) == expected


def test_placeholders_are_inserted_once(spark, awkward_dir, namespace):
    maintenance.placeholder_members(spark, awkward_dir, namespace.path)
    first = namespace.versions()
    again = maintenance.placeholder_members(spark, awkward_dir, namespace.path)
    assert namespace.versions() == first
    assert_matches_sql(again, maintenance_sql.PLACEHOLDER_MEMBERS, awkward_dir)


def test_a_second_purge_deletes_nothing(spark, awkward_dir, namespace):
    first = maintenance.purge_departed_members(
        spark, awkward_dir, namespace.path
    ).collect()
    assert all(row.n_deleted > 0 for row in first)
    second = maintenance.purge_departed_members(spark, awkward_dir, namespace.path)
    assert_rows_equal(
        second, *[(row.table_name, row.n_after, 0, row.n_after) for row in first]
    )


def test_reloading_a_month_leaves_the_files_of_the_others(spark, namespace):
    old = texts(spark, "id month", ("1", "2024-11"), ("2", "2024-12"), ("3", "2024-10"))
    new = texts(spark, "id month", ("4", "2024-11"), ("5", "2024-12"))
    before = set(
        maintain.write_partitioned(old, "loans", "month", namespace).inputFiles()
    )
    maintain.reload_partition(new, "loans", "month", "2024-12", namespace)
    reloaded = maintain.reload_partition(new, "loans", "month", "2024-10", namespace)
    assert_rows_equal(reloaded, ("1", "2024-11"), ("5", "2024-12"))
    assert before & set(reloaded.inputFiles()) == {
        path for path in before if "month=2024-11" in path
    }
    unused = {
        folder.rpartition("/")[2]
        for folder in namespace.unused_folders()
        if "month=" in folder
    }
    assert unused == {"month=2024-10", "month=2024-12"}


def test_a_table_that_is_not_stored_by_month_cannot_have_one_reloaded(spark, namespace):
    rows = namespace.replace("loans", texts(spark, "id month", ("1", "2024-11")))
    with pytest.raises(LayoutError, match="not stored by month"):
        maintain.reload_partition(rows, "loans", "month", "2024-11", namespace)


@pytest.mark.parametrize("earlier_job", ["refused refresh", "refresh", "plain loads"])
def test_jobs_give_their_results_on_a_namespace_that_is_in_use(
    spark, tmp_path, earlier_job
):
    library = make_clean_library() | {
        "book_updates": make_dirty_library()["book_updates"][:9]
    }
    library["members_next"] = library["members"][1:]
    library["return_status"] = library["return_status"][:2]
    if earlier_job != "refresh":
        library["issued_status"].append(("L4", "M9", None, "2024-12-02", None, None))
    data_dir = write_data_folder(tmp_path / "data", library)
    used = Namespace(spark, str(tmp_path / "used"))
    staged = read_staged(spark, data_dir)
    if earlier_job == "plain loads":
        for table in LIBRARY:
            load_table(staged[table.name], table, used)
    else:
        assert refresh(staged, LIBRARY, used).first().published == (
            earlier_job == "refresh"
        )

    expected = {
        maintenance.loans_month_reload: maintenance_sql.LOANS_MONTH_RELOAD,
        maintenance.books_upsert: maintenance_sql.BOOKS_UPSERT,
        maintenance.placeholder_members: maintenance_sql.PLACEHOLDER_MEMBERS,
        maintenance.purge_departed_members: maintenance_sql.PURGE_DEPARTED_MEMBERS,
        loads.refresh_resume: loads_sql.REFRESH_RESUME,
    }

    def compare(job) -> None:
        target = str(shutil.copytree(tmp_path / "used", tmp_path / job.__name__))
        assert_matches_sql(job(spark, data_dir, target), expected[job], data_dir)

    map_concurrently(spark, compare, expected)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_a_sample_holds_exactly_what_its_members_need(
    spark, request, folder, namespace
):
    data_dir = request.getfixturevalue(folder)
    report = maintenance.referential_sample(spark, data_dir, namespace.path)
    staged = {
        table.name: create_duckdb_connection(data_dir)
        .sql(f"FROM {table.name}")
        .fetchall()
        for table in LIBRARY
    }

    def rows_of(
        table: str, position: int, naming_rows: list[tuple], naming_position: int
    ) -> list[tuple]:
        named = {row[naming_position] for row in naming_rows} - {None}
        return [row for row in staged[table] if row[position] in named]

    kept = {"members": rows_of("members", 0, namespace.read("members").collect(), 0)}
    loans = kept["issued_status"] = rows_of("issued_status", 1, kept["members"], 0)
    kept |= {
        "return_status": rows_of("return_status", 1, loans, 0),
        "books": rows_of("books", 0, loans, 4),
    }
    kept["employees"] = rows_of("employees", 0, loans, 5)
    kept["branch"] = rows_of("branch", 0, kept["employees"], 4)
    assert {name: row_multiset(namespace.read(name)) for name in kept} == {
        name: Counter(rows) for name, rows in kept.items()
    }
    keys = Counter((name, row[0]) for name, rows in kept.items() for row in rows)
    assert_rows_equal(report, *[(*key, n_rows) for key, n_rows in keys.items()])

    n_members, n_drawn = (
        len({row[0] for row in tables["members"]} - {None}) for tables in (staged, kept)
    )
    assert abs(n_drawn - n_members / 10) <= 1.5 * math.sqrt(n_members) + 1
