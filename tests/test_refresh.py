"""Tests for batch loads: published output, and table state after validation failures or interruptions."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from shelfload import (
    Field,
    ForeignKey,
    Namespace,
    Table,
    Warehouse,
    load_folder,
    refresh,
    refresh_with_quarantine,
)
from shelfload.declarations import with_loose_keys
from shelfload.lending.tables import (
    BOOKS,
    BRANCH,
    EMPLOYEES,
    LIBRARY,
    LOANS,
    MEMBERS,
    RETURNS,
)
from shelfload.operators.conform import MissingColumnsError
from shelfload.operators.constraints import flag_orphans
from shelfload.plans import load
from shelfload.plans.quarantine import (
    quarantine_name,
    refresh_with_match_counts,
    release_quarantined,
)
from tests.made_up_data import export_csv_text, make_clean_library
from tests.support import (
    assert_rows_equal,
    row_multiset,
    with_read_counter,
    fail_on_read,
    get_parquet_mtimes,
    get_query_plan,
    settings,
    make_staged_tables,
    texts,
    write_files,
)

STAFF_TABLES = (BRANCH, EMPLOYEES)
ROOM = Table("room", (Field.text("room_id"),), ("room_id",))
HOST = Table("host", (Field.text("host_id"),), ("host_id",))
TALK = Table(
    "talk",
    (Field.text("talk_id"), Field.text("room"), Field.text("host")),
    ("talk_id",),
    (ForeignKey(("room",), ROOM, loose=True), ForeignKey(("host",), HOST, loose=True)),
)
LOADED_RETURNS = [("R1", "L1", date(2024, 1, 20)), ("R2", "L1", date(2024, 1, 21))]


def _snapshot_tables(namespace: Namespace) -> dict:
    return {name: row_multiset(namespace.read(name)) for name in namespace.versions()}


def _library_with_rows(**extra_rows: list[tuple]) -> dict[str, list]:
    return {
        name: rows + extra_rows.get(name, [])
        for name, rows in make_clean_library().items()
    }


def test_load_resolves_columns_by_name(spark, namespace):
    staged_df = texts(
        spark,
        "extra reg_date member_address member_name member_id",
        ("x", "2020-1-5", "", " A ", "M1"),
    )
    assert_rows_equal(
        load.load_table(staged_df, MEMBERS, namespace),
        ("M1", " A ", "", date(2020, 1, 5)),
    )
    with pytest.raises(MissingColumnsError, match="reg_date"):
        load.load_table(staged_df.drop("reg_date"), MEMBERS, namespace)


def test_valid_refresh_publishes_all_tables_and_is_idempotent(spark, namespace):
    staged = make_staged_tables(spark, make_clean_library())
    report = row_multiset(refresh(staged, LIBRARY[::-1], namespace))
    assert {
        ("books", 3, 0, 3, 1, 0, 0, 0, True),
        ("return_status", 4, 2, 2, 0, 0, 0, 0, True),
    } < set(report)
    assert [namespace.read(table.name).schema for table in LIBRARY] == [
        table.schema for table in LIBRARY
    ]
    assert_rows_equal(namespace.read(RETURNS.name), *LOADED_RETURNS)

    snapshot = _snapshot_tables(namespace)
    assert row_multiset(refresh(staged, LIBRARY, namespace)) == report
    assert _snapshot_tables(namespace) == snapshot


@pytest.mark.parametrize(
    "employee, counts",
    [
        pytest.param(("S1", "Twin", None, None, "B1"), (2, 0, 0), id="repeated key"),
        pytest.param((None, "Nobody", None, None, "B1"), (1, 0, 0), id="null key"),
        pytest.param(
            ("S1234567890", "Long", None, None, "B1"), (0, 1, 0), id="long id"
        ),
        pytest.param(("S3", "Stray", None, None, "b1"), (0, 0, 1), id="unknown branch"),
    ],
)
def test_constraint_violation_leaves_all_tables_unchanged(
    spark, namespace, employee, counts
):
    load.resume_load(
        make_staged_tables(spark, make_clean_library()), STAFF_TABLES, namespace
    )
    snapshot = _snapshot_tables(namespace)
    staged = make_staged_tables(
        spark,
        _library_with_rows(employees=[employee], branch=[("B3", None, None, None)]),
    )
    report_df = refresh(staged, STAFF_TABLES, namespace).select(
        "n_bad_key", "n_too_long", "n_orphan", "published"
    )
    assert_rows_equal(report_df, (0, 0, 0, False), (*counts, False))
    assert _snapshot_tables(namespace) == snapshot


def test_failed_initial_refresh_leaves_empty_tables(spark, namespace):
    staged = make_staged_tables(spark, make_clean_library())
    with pytest.raises(PySparkException, match="lost input"):
        refresh(
            staged | {EMPLOYEES.name: fail_on_read(staged[EMPLOYEES.name])},
            STAFF_TABLES,
            namespace,
        )
    assert _snapshot_tables(namespace) == {BRANCH.name: {}, EMPLOYEES.name: {}}


def test_branch_rejection_cascades_to_employees_loans_and_returns(spark, namespace):
    library = make_clean_library()
    conflicting_row = ("B1", "S1", "Elsewhere", None)
    staged = make_staged_tables(
        spark,
        _library_with_rows(
            branch=[conflicting_row, conflicting_row], books=library["books"][:1] * 2
        ),
    )
    refresh_with_quarantine(staged, LIBRARY, namespace)

    assert_rows_equal(
        namespace.read(quarantine_name(BRANCH)),
        ("branch", "key_conflict", *library["branch"][0]),
        ("branch", "key_conflict", *conflicting_row),
        ("branch", "repeat", *conflicting_row),
    )
    assert_rows_equal(
        namespace.read(quarantine_name(BOOKS)),
        *[("books", "repeat", *library["books"][0])] * 2,
    )
    orphans = [("return_status", "orphan", *row) for row in library["return_status"]]
    assert_rows_equal(namespace.read(quarantine_name(RETURNS)), *orphans)
    assert_rows_equal(
        namespace.read(EMPLOYEES.name),
        ("S2", "Una Kerr", None, Decimal("12345678.50"), None),
    )
    assert_rows_equal(namespace.read(LOANS.name).select("issued_id"), ("L2",), ("L3",))

    snapshot = _snapshot_tables(namespace)
    refresh_with_quarantine(staged, [BOOKS, LOANS], namespace)
    assert _snapshot_tables(namespace) == snapshot


def test_loose_keys_load_with_parent_value_and_are_quarantined_with_original_value(
    spark, namespace
):
    branches = [(branch_id, None, None, None) for branch_id in ("b1", "B1", "B2")]
    employees = [
        (f"S{i}", None, None, None, branch_id)
        for i, branch_id in enumerate(["b1", "b1 ", "b2", None, " B2"])
    ]
    staged = make_staged_tables(
        spark, {"branch": branches, "employees": [*employees, employees[2]]}
    )
    expected = [("S0", "b1"), ("S1", "B1"), ("S2", "B2"), ("S3", None)]

    report_df = refresh_with_match_counts(
        staged, with_loose_keys(STAFF_TABLES), namespace
    )
    assert_rows_equal(report_df, ("employees", "branch_id", 1, 1, 2, 1, 4))
    assert_rows_equal(
        namespace.read(EMPLOYEES.name).select("emp_id", "branch_id"), *expected
    )
    quarantined_df = namespace.read(quarantine_name(EMPLOYEES)).select(
        "_outcome", "branch_id"
    )
    assert_rows_equal(quarantined_df, ("repeat", "b2"), ("orphan", " B2"))

    valid_staged = make_staged_tables(
        spark, {"branch": branches, "employees": employees[:4]}
    )
    assert (
        refresh(valid_staged, with_loose_keys(STAFF_TABLES), namespace)
        .first()
        .published
    )
    assert_rows_equal(
        namespace.read(EMPLOYEES.name).select("emp_id", "branch_id"), *expected
    )


@pytest.mark.parametrize("limit", ["10MB", "-1"], ids=["broadcast", "shuffled"])
def test_loose_keys_match_their_own_parent_tables_and_are_counted_in_one_pass(
    spark, namespace, limit
):
    valid = [("1", "a", "x"), ("2", "A ", None), ("3", None, "X"), ("4", " ", "x")]
    orphans = [("5", "x", "a"), ("6", "a", "")]
    conflicts = [("7", "a", "x"), ("7", "A", "x")]
    null_key_row = (None, "a", "x")
    staged = {
        ROOM.name: texts(spark, ROOM.columns, ("a",), ("a",), ("",), (None,)),
        HOST.name: texts(spark, HOST.columns, ("x",)),
        TALK.name: texts(
            spark,
            TALK.columns,
            *valid,
            *orphans,
            *conflicts,
            valid[1],
            orphans[0],
            null_key_row,
            null_key_row,
        ),
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        report_df = refresh_with_match_counts(staged, [ROOM, HOST, TALK], namespace)
    assert get_query_plan(report_df).count("ReadSchema") == 2
    assert_rows_equal(
        report_df, ("talk", "room", 1, 2, 2, 1, 4), ("talk", "host", 1, 2, 1, 2, 4)
    )
    assert_rows_equal(
        namespace.read(TALK.name),
        ("1", "a", "x"),
        ("2", "a", None),
        ("3", None, "x"),
        ("4", "", "x"),
    )
    assert_rows_equal(
        namespace.read(quarantine_name(TALK)).drop("_table_name"),
        *[("orphan", *row) for row in orphans],
        *[("key_conflict", *row) for row in conflicts],
        *[("repeat", *row) for row in (valid[1], orphans[0])],
        *[("null_key", *null_key_row)] * 2,
    )


def test_all_loose_key_values_are_collected_in_one_scan(spark):
    talks_df = texts(
        spark, TALK.columns, ("1", "A", "x "), ("2", "x", "a"), ("3", None, None)
    )
    parents = {
        ROOM.name: texts(spark, ROOM.columns, ("a",)),
        HOST.name: texts(spark, HOST.columns, ("x",)),
    }
    instrumented_df, n_read = with_read_counter(talks_df)
    flagged_df = flag_orphans(
        talks_df, TALK.foreign_keys, parents, "orphan", like=instrumented_df
    )
    assert_rows_equal(
        flagged_df.select("talk_id", "orphan"), ("1", False), ("2", True), ("3", False)
    )
    assert n_read.value == 3


def test_quarantine_prunes_partitions_of_loaded_rows_without_duplicates(
    spark, namespace, monkeypatch
):
    drafted_dfs = {}
    original_draft_all = namespace.draft_all
    monkeypatch.setattr(
        namespace,
        "draft_all",
        lambda tables: drafted_dfs.update(tables) or original_draft_all(tables),
    )
    refresh_with_quarantine(
        {ROOM.name: texts(spark, ROOM.columns, ("a",), ("b",), ("b",))},
        [ROOM],
        namespace,
    )
    quarantined_df = drafted_dfs[quarantine_name(ROOM)]
    assert re.search(
        r"PartitionFilters: .*NOT _outcome#\d+ IN \(loaded,",
        get_query_plan(quarantined_df),
    )
    assert_rows_equal(quarantined_df, ("room", "repeat", "b"))
    assert_rows_equal(namespace.read(ROOM.name), ("a",), ("b",))


def test_late_arriving_member_releases_loans_and_returns_atomically_and_idempotently(
    spark, namespace
):
    loans = [
        ("L4", "M3", None, "2024-1-5", None, None),
        ("L5", "M3", None, None, "no such book", None),
    ]
    staged = make_staged_tables(
        spark,
        _library_with_rows(
            issued_status=loans, return_status=[("R5", "L4", None, None, None)]
        ),
    )
    refresh_with_quarantine(staged, LIBRARY, namespace)
    late_batch = {
        MEMBERS.name: texts(
            spark,
            MEMBERS.columns,
            ("M1", "Changed", None, None),
            ("M3", "New", None, None),
        )
    }
    versions_before = namespace.versions()
    with pytest.raises(PySparkException, match="lost input"):
        release_quarantined(
            {MEMBERS.name: fail_on_read(late_batch[MEMBERS.name])}, LIBRARY, namespace
        )
    assert namespace.versions() == versions_before

    outcomes = dict(
        release_quarantined(late_batch, LIBRARY, namespace).drop("table_name").collect()
    )
    waiting = dict.fromkeys(["L5", "R3", "R4"], "waiting")
    assert outcomes == {"M3": "added", "L4": "released", "R5": "released"} | waiting
    assert_rows_equal(
        namespace.read(MEMBERS.name).select("member_name"),
        (" Edda Voss ",),
        ("Rune Aas",),
        ("New",),
    )
    assert ("L4", "M3", None, date(2024, 1, 5), None, None) in row_multiset(
        namespace.read(LOANS.name)
    )
    assert_rows_equal(
        namespace.read(quarantine_name(LOANS)), ("issued_status", "orphan", *loans[1])
    )

    versions_after = namespace.versions()
    assert (
        dict(
            release_quarantined(late_batch, LIBRARY, namespace)
            .drop("table_name")
            .collect()
        )
        == waiting
    )
    assert namespace.versions() == versions_after


def test_quarantine_metadata_does_not_collide_with_user_columns(spark, namespace):
    columns = ["row", "outcome", "conflict", "table_name", "n_copies"]
    appeals = Table("appeals", tuple(map(Field.text, columns)), ("row",))
    appeal = ("1", "upheld", "no", "fees", "3")
    refresh_with_quarantine(
        {"appeals": texts(spark, columns, appeal, appeal)}, [appeals], namespace
    )
    assert_rows_equal(namespace.read("appeals"), appeal)
    assert_rows_equal(
        namespace.read(quarantine_name(appeals)), ("appeals", "repeat", *appeal)
    )


def test_refresh_handles_tables_with_only_key_columns(spark, namespace):
    tags = Table("tags", (Field.text("tag"),), ("tag",))
    links = Table(
        "links",
        (Field.text("tag"), Field.date("day")),
        ("tag", "day"),
        (ForeignKey(("tag",), tags),),
    )
    link_rows = [
        ("a", "2024-1-5"),
        ("a", "2024-01-05"),
        ("a", "junk"),
        ("a", "2024-02-01"),
        ("b", "2024-02-01"),
    ]
    staged = {
        "tags": texts(spark, "tag", ("a",), ("a",)),
        "links": texts(spark, "tag day", *link_rows),
    }

    report_df = refresh(staged, [tags, links], namespace).select(
        "table_name", "n_bad_key", "n_orphan"
    )
    assert_rows_equal(report_df, ("tags", 2, 0), ("links", 3, 1))
    refresh_with_quarantine(staged, [tags, links], namespace)
    assert_rows_equal(namespace.read("tags"), ("a",))
    assert_rows_equal(namespace.read("links"), ("a", date(2024, 2, 1)))


def test_load_resumes_after_crash_without_rewriting_completed_tables(spark, namespace):
    staged = make_staged_tables(spark, make_clean_library())
    with pytest.raises(PySparkException, match="lost input"):
        load.resume_load(
            staged | {LOANS.name: fail_on_read(staged[LOANS.name])}, LIBRARY, namespace
        )
    completed = namespace.versions()
    mtimes = get_parquet_mtimes(f"{namespace.path}/{MEMBERS.name}")
    assert set(completed) == {"branch", "employees", "books", "members"}

    restarted = Namespace(spark, namespace.path)
    assert load.resume_load(
        {name: staged[name] for name in staged.keys() - completed}, LIBRARY, restarted
    )
    assert get_parquet_mtimes(f"{namespace.path}/{MEMBERS.name}") == mtimes
    assert [restarted.versions()[table.name].run_no for table in LIBRARY] == [
        1,
        1,
        1,
        1,
        2,
        2,
    ]
    assert_rows_equal(restarted.read(RETURNS.name), *LOADED_RETURNS)


def test_strict_date_conversion_skips_tables_with_invalid_dates(spark, namespace):
    staged = make_staged_tables(
        spark,
        _library_with_rows(issued_status=[("L4", None, None, "NULL", None, None)]),
    )
    load.convert_dates_strictly(staged, [MEMBERS, LOANS], namespace)
    assert set(namespace.versions()) == {MEMBERS.name}
    assert_rows_equal(
        namespace.read(MEMBERS.name).select("reg_date"), (date(2021, 3, 9),), (None,)
    )


def test_drop_empty_columns_rewrites_only_affected_tables(spark, namespace):
    load.drop_empty_columns(make_staged_tables(spark, make_clean_library()), namespace)
    assert set(namespace.versions()) == {RETURNS.name}
    assert_rows_equal(
        namespace.read(RETURNS.name),
        *[(*row[:2], row[3]) for row in make_clean_library()[RETURNS.name]],
    )


def test_load_folder_registers_typed_tables_in_catalog(spark, tmp_path):
    folder = write_files(
        tmp_path / "in",
        export_csv_text(make_clean_library()) | {"other.csv": "reg_date\njunk\n"},
    )
    totals_df = load_folder(
        folder, LIBRARY, Warehouse(spark, str(tmp_path / "out"), in_catalog=True)
    )
    assert ("return_status", 4, 2, 0, 8, None, date(2024, 1, 21), True) in row_multiset(
        totals_df
    )
    prices_df = spark.sql("SELECT isbn, rental_price FROM final.books")
    assert_rows_equal(
        prices_df, ("007", Decimal("7.00")), ("008", Decimal("4.21")), ("009", None)
    )
    assert_rows_equal(spark.table("final.return_status"), *LOADED_RETURNS)
    assert spark.table("raw.return_status").count() == 4


def test_load_folder_leaves_tables_unchanged_on_rerun_or_invalid_input(spark, tmp_path):
    valid_csv = export_csv_text(make_clean_library())["members.csv"]
    # These data errors are synthetic.
    invalid_inputs = {
        "missing file": {"other.csv": valid_csv},
        "missing column": {
            "members.csv": "member_id,member_name,member_address\nM3,a,b\n"
        },
        "over budget": {"members.csv": valid_csv + "M3,a,b,\n" + "bad\n" * 51},
        "invalid date": {"members.csv": valid_csv + "M3,a,b,2023-02-29\n"},
        "repeated key": {"members.csv": valid_csv + "M1,a,b,\n"},
    }
    warehouse = Warehouse(spark, str(tmp_path / "out"))

    def try_load(name: str, files: dict[str, str]) -> bool:
        return (
            load_folder(write_files(tmp_path / name, files), [MEMBERS], warehouse)
            .first()
            .published
        )

    assert try_load("first", {"members.csv": valid_csv})
    snapshot = _snapshot_tables(warehouse.final)
    assert try_load("second", {"members.csv": valid_csv})
    assert [
        name for name, files in invalid_inputs.items() if try_load(name, files)
    ] == []
    assert _snapshot_tables(warehouse.final) == snapshot
