"""Tests for the output of the clean and stage steps, using synthetic valid and malformed files."""

from __future__ import annotations

from shelfload import CleaningRules, Namespace, Warehouse, clean, read_folder, stage
from shelfload.operators import csv_checks
from shelfload.operators.csv_checks import first_rows, sampled_field_widths
from shelfload.operators.inference import inference_losses, read_inferred
from shelfload.plans.clean import CLEANED
from shelfload.plans.stage import (
    FILES_REPORT,
    WIDTHS_REPORT,
    split_rejects,
    stage_with_inferred_types,
)
from shelfload.queries.csv_files import EXPORT_RULES
from shelfload.sources.csv_archive import read_archive
from shelfload.sources.csv_sink import read_published_folder
from tests.made_up_data import (
    archive,
    export_csv_text,
    make_clean_library,
    write_data_folder,
)
from tests.support import assert_rows_equal, get_query_plan, settings, write_files


def _read_cleaned_lines(namespace: Namespace) -> dict[str, list[str]]:
    """Return each cleaned file's header followed by its sorted records, keyed by file path."""
    delivery = read_published_folder(namespace, CLEANED)
    lines = {file_path: [header] for file_path, header in delivery.files.collect()}
    for file_path, record in sorted(delivery.records.drop("record_id").collect()):
        lines[file_path].append(record)
    return lines


def test_clean_normalizes_types_and_reports_orphans_without_dropping_them(
    spark, tmp_path, namespace
):
    delivery = read_folder(
        spark, write_files(tmp_path / "in", export_csv_text(make_clean_library()))
    )
    assert clean(delivery, EXPORT_RULES, namespace).written

    files = _read_cleaned_lines(namespace)
    assert files["branch.csv"][1:] == [
        "B1,S1,1 Quay Lane,+99901",
        'B2,S9,"Flat 2\\B, Mill Yard",00099902',
    ]
    assert files["employees.csv"][1:] == [
        "S1,Ivo Brandt,Head,52000.0,B1",
        "S2,Una Kerr,,12345678.5,",
    ]
    assert (
        files["members.csv"][1] == 'M1, Edda Voss ,"4 Elm Row\nUpper Dale",2021-03-09'
    )
    assert files["return_status.csv"][3:] == ["R3,L77,,2024-03-01,", "R4,,,,"]

    relation = "return_status_issued_id"
    assert_rows_equal(namespace.read(f"{relation}_coverage"), (True, 2), (False, 2))
    assert_rows_equal(
        namespace.read(f"{relation}_orphans"),
        *make_clean_library()["return_status"][2:],
    )
    assert_rows_equal(namespace.read(f"{relation}_orphan_keys"), ("L77",), (None,))


def test_invalid_date_leaves_previous_cleaned_files_unchanged(
    spark, tmp_path, namespace
):
    rules = CleaningRules(date_columns=frozenset({"day"}))
    valid_delivery = read_folder(
        spark, write_files(tmp_path / "good", {"t.csv": "id,day\n1,2024-1-2\n"})
    )
    invalid_delivery = read_folder(
        spark,
        write_files(
            tmp_path / "bad", {"t.csv": "id,day\n2,2023-02-29\n", "u.csv": "id\n3\n"}
        ),
    )
    clean(valid_delivery, rules, namespace)
    result = clean(invalid_delivery, rules, namespace)
    assert not result.written and {row.n_reread for row in result.report.collect()} == {
        None
    }
    assert _read_cleaned_lines(namespace) == {"t.csv": ["id,day", "1,2024-01-02"]}


def test_clean_preserves_headers_and_can_drop_empty_columns(spark, tmp_path, namespace):
    files = {
        "t.csv": 'A b,none,A b,"x,y",\n1,NULL,2,,4\n5,,6,7,8\n',
        "no rows.csv": "a,b\n",
    }
    clean(
        read_folder(spark, write_files(tmp_path / "in", files)),
        CleaningRules(drop_empty_columns=True),
        namespace,
    )
    assert _read_cleaned_lines(namespace) == {
        "t.csv": ['A b,A b,"x,y",', "1,2,,4", "5,6,7,8"],
        "no rows.csv": ["a,b"],
    }


def test_stage_writes_string_tables_rejects_and_widths(spark, tmp_path):
    files = {
        "Shelf Count.csv": f'Tag No.,Note,note\n007, NULL ,{"x" * 40}\n\nshort\n"a"b,1,2\n'
    }
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    result = stage(read_folder(spark, write_files(tmp_path / "in", files)), warehouse)

    assert_rows_equal(
        result.report, ("Shelf Count.csv", "shelf_count", "loaded", 3, 1, 2)
    )
    staged_df = warehouse.raw.read("shelf_count")
    assert staged_df.dtypes == [
        ("tag_no", "string"),
        ("note", "string"),
        ("note_1", "string"),
    ]
    assert_rows_equal(staged_df, ("007", " NULL ", "x" * 40))
    assert_rows_equal(
        warehouse.errors.read("Shelf Count.csv"),
        ("short", "too_few"),
        ('"a"b,1,2', "bad_quoting"),
    )
    widths_df = warehouse.reports.read(WIDTHS_REPORT).drop("table_name")
    assert_rows_equal(
        widths_df, ("tag_no", 3, 50), ("note", 6, 50), ("note_1", 40, 100)
    )


def test_stage_reports_widths_for_header_only_file(spark, tmp_path):
    delivery = read_folder(
        spark, write_files(tmp_path / "in", {"t.csv": "a\n", "u.csv": "b,c\n1,22\n"})
    )
    widths_df = stage(delivery, Warehouse(spark, str(tmp_path / "out"))).widths
    assert_rows_equal(
        widths_df, ("t", "a", 0, 50), ("u", "b", 1, 50), ("u", "c", 2, 50)
    )


def test_failed_file_keeps_previous_table_and_does_not_block_other_files(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    first_batch = {
        "over.csv": "a,b\nold,row\n",
        "within.csv": "gone\nold\nbad,record\n",
    }
    second_batch = {
        "over.csv": "a,b\n1,2\n" + "bad\n" * 51,
        "within.csv": "a,b\n1,2\n" + "bad\n" * 50,
        "twin.csv": "a\n1\n",
        "Twin!.csv": "a\n2\n",
        "mixed.csv/part-0": "a\n1\n",
        "mixed.csv/part-1": "b\n2\n",
        "_hidden.csv": "a\n1\n",
        "zero.csv": "",
    }
    stage(read_folder(spark, write_files(tmp_path / "first", first_batch)), warehouse)
    result = stage(
        read_folder(spark, write_files(tmp_path / "second", second_batch)), warehouse
    )

    assert {staged.file.stem for staged in result.failed} == {
        "over",
        "twin",
        "Twin!",
        "mixed",
        "_hidden",
    }
    assert set(warehouse.raw.versions()) == {"over", "within"}
    assert_rows_equal(warehouse.raw.read("over"), ("old", "row"))
    assert_rows_equal(warehouse.raw.read("within"), ("1", "2"))
    assert [
        warehouse.errors.read(name).count() for name in ("over.csv", "within.csv")
    ] == [51, 50]


def test_rows_are_accepted_only_from_files_within_error_budget(
    spark, tmp_path, namespace
):
    files = {"good.csv": "a,b\n1,\nbad\n\n", "bad.csv": "a,b\n2,3\nbad\nbad\n"}
    split_rejects(
        read_folder(spark, write_files(tmp_path / "in", files)),
        namespace,
        error_budget=1,
    )
    assert namespace.read("accepted").select("file_path", "values").collect() == [
        ("good.csv", ["1", None])
    ]
    assert_rows_equal(
        namespace.read("quarantine").groupBy("file_path").count(),
        ("good.csv", 1),
        ("bad.csv", 2),
    )
    assert len(namespace.versions()["quarantine"].folders) == 2


def test_files_are_staged_with_inferred_types(spark, tmp_path, namespace):
    files = {
        "t.csv": 'Phone,Price,Flag,Title,Unused\n+99901,"7.00",TRUE,2046,NULL\nN/A,1e3,false,1d,\n'
    }
    delivery = read_folder(spark, write_files(tmp_path / "in", files))
    stage_with_inferred_types(delivery, namespace)
    staged_df = namespace.read("t.csv")
    assert [data_type for _, data_type in staged_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert_rows_equal(
        staged_df, (99901, 7.0, True, "2046", None), (None, 1000.0, False, "1d", None)
    )

    tables, _ = read_inferred(delivery, keep_text={"phone"})
    assert_rows_equal(tables["t.csv"].select("phone"), ("+99901",), (None,))


def test_values_outside_sample_can_overflow_sampled_width(spark, tmp_path):
    lines = ["a", "", "x" * 39 + ",ragged", "x" * 51, "x" * 50]
    folder = write_files(
        tmp_path, {"long.csv": "\n".join(lines), "short.csv": "a\n" + "x" * 51}
    )
    widths_df = sampled_field_widths(read_folder(spark, folder), n_records=2)
    assert_rows_equal(
        widths_df, ("long.csv", 1, 39, 50, 1), ("short.csv", 1, 51, 100, 0)
    )


def test_stage_skips_only_empty_files_and_reports_failure_reasons(spark, tmp_path):
    files = {
        "nested.csv/y=1/part-0": "a\n1\n",
        "nested.csv/y=2/part-0": "a\n2\n",
        "marked.csv": "\ufeff",
    }
    folder = write_files(
        tmp_path / "in", files | {"broken.csv": '"a\n1\n', "blank.csv": "\na\n1\n"}
    )
    (tmp_path / "in/latin.csv").write_bytes("name\nMüller\n".encode("latin-1"))
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    stage(read_folder(spark, folder), warehouse)

    report = {
        row.table_name: row for row in warehouse.reports.read(FILES_REPORT).collect()
    }
    assert (
        report["nested"].status,
        report["nested"].n_rows,
        report["marked"].status,
    ) == ("loaded", 2, "skipped")
    for name, reason in {
        "broken": "quoting",
        "blank": "blank",
        "latin": "not UTF-8",
    }.items():
        assert report[name].status == "failed" and reason in report[name].reason


def test_timestamps_use_first_matching_format_regardless_of_time_zone(
    spark, tmp_path, namespace
):
    formats = [
        "yyyy-MM-dd'T'HH:mm:ss.SSS",
        "M/d/yyyy H:mm",
        "d/M/yyyy H:mm",
        "dd.MM.yyyy",
    ]
    rules = CleaningRules(time_layouts={"at": formats})
    timestamps = {
        "2024-03-10T02:30:00.120": "2024-03-10 02:30:00.120000",
        " 3/4/2024 5:06 ": "2024-03-04 05:06:00.000000",
        "13/4/2024 23:59": "2024-04-13 23:59:00.000000",
        "29.02.2024": "2024-02-29 00:00:00.000000",
        "NULL": '""',
    }
    valid_delivery = read_folder(
        spark, write_files(tmp_path / "good", {"t.csv": "\n".join(["at", *timestamps])})
    )
    invalid_delivery = read_folder(
        spark,
        write_files(tmp_path / "bad", {"t.csv": "at\n3/4/2024 24:00\n1.1.2024\n"}),
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert clean(valid_delivery, rules, namespace).written
    assert clean(invalid_delivery, rules, namespace).objections == [
        "2 values in at of t.csv fit no layout, such as '1.1.2024'"
    ]
    assert _read_cleaned_lines(namespace) == {
        "t.csv": ["at", *sorted(timestamps.values())]
    }


def test_inference_losses_flags_lossy_numeric_casts(spark, tmp_path):
    lines = [
        "phone,whole,fine,round,word",
        "+491,1234567890123456789,0.1234567890123456,1200000000000000000.0,+1",
    ]
    folder = write_files(
        tmp_path, {"t.csv": "\n".join([*lines, "-007,0,NULL,0.5e-03,x"])}
    )
    assert_rows_equal(
        inference_losses(read_folder(spark, folder)).drop("file_path"),
        (1, 2, 1, 1, 0, "+491", True),
        (2, 2, 0, 0, 0, None, False),
        (3, 1, 0, 0, 1, "0.1234567890123456", True),
        (4, 2, 0, 0, 0, None, False),
    )


def test_preview_reads_leading_records_and_extends_scan_only_when_needed(
    spark, tmp_path
):
    files = {
        f"{n_malformed}.csv": [
            "a",
            *["bad,record"] * n_malformed,
            *"1234",
            *["5"] * 300,
        ]
        for n_malformed in (0, 99, 1500)
    }
    delivery = read_archive(
        spark, write_data_folder(tmp_path, archive(files | {"short.csv": ["a", "1"]}))
    )
    expected = [(name, number, 1, str(number)) for name in files for number in (1, 2)]
    assert_rows_equal(first_rows(delivery, n=2), *expected, ("short.csv", 1, 1, "1"))
    assert "LessThanOrEqual(record_id" in get_query_plan(
        csv_checks._read_leading_records(delivery, 100)[0].records
    )
