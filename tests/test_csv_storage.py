"""Tests for reading, unpacking and writing CSV files, using synthetic valid and malformed data."""

from __future__ import annotations

import csv
import random
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfload import Namespace, read_folder
from shelfload.operators.encoding import BAD_LINES_TABLE, check_encoding
from shelfload.operators.reconcile import ReconciliationError
from shelfload.sources import csv_folder, csv_sink, filesystem
from shelfload.sources.csv_archive import read_archive, read_unpacked, unpack
from shelfload.sources.csv_sink import (
    csv_folder_path,
    publish_csv_folder,
    read_published_folder,
)
from tests.made_up_data import BOM, EDGE_CASE_TEXTS, archive, write_data_folder
from tests.support import assert_rows_equal, row_multiset, settings, texts, write_files


def _read_ordered_records(spark, folder: str) -> list[str]:
    return [
        row.record_text
        for row in read_folder(spark, folder).records.orderBy("record_id").collect()
    ]


def _list_part_files(namespace: Namespace) -> list[Path]:
    return sorted(
        Path(csv_folder_path(namespace, "out").removeprefix("file:")).glob(
            "*.csv/part-*"
        )
    )


def test_only_top_level_csv_files_are_discovered(spark, tmp_path):
    files = {
        "a [1].csv": "x\n1\n",
        "empty.csv": "",
        "a.csv.bak": "x\n2\n",
        "old/b.csv": "x\n3\n",
    }
    data_file, empty_file = read_folder(spark, write_files(tmp_path, files)).csv_files()
    assert (data_file.table_name, empty_file.table_name, empty_file.is_empty) == (
        "a_1",
        "empty",
        True,
    )
    assert_rows_equal(data_file.rows(), ("1",))


def test_empty_folder_has_no_files(spark, tmp_path):
    assert read_folder(spark, str(tmp_path)).csv_files() == []


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_values_are_read_verbatim(spark, tmp_path, line_end):
    lines = [
        f'{BOM}"Id",Note',
        '1," say ""hi"", \r\nthen go\\"',
        "",
        "2,NULL",
        '3,""',
        " 4 ,no line end",
    ]
    [file] = read_folder(
        spark, write_files(tmp_path, {"notes.csv": line_end.join(lines)})
    ).csv_files()
    assert file.columns == ("id", "note")
    assert_rows_equal(
        file.rows(),
        ("1", ' say "hi", \r\nthen go\\'),
        ("2", "NULL"),
        ("3", None),
        (" 4 ", "no line end"),
    )


def test_part_files_are_read_as_one_table(spark, tmp_path):
    parts = {
        "t.csv/part-0": "a\n1\n",
        "t.csv/part-1": "a\n2\na\n",
        "t.csv/part-2": "",
        "t.csv/_SUCCESS": "x",
    }
    assert _read_ordered_records(spark, write_files(tmp_path, parts)) == ["1", "2", "a"]


def test_mismatched_part_file_headers_raise_error(spark, tmp_path):
    folder = write_files(
        tmp_path, {"t.csv/part-0": "a,b\n1,2\n", "t.csv/part-1": "b,a\n2,1\n"}
    )
    with pytest.raises(PySparkException, match="differ in their header"):
        _read_ordered_records(spark, folder)


@pytest.mark.parametrize(
    "pieces",
    [
        pytest.param(["1,a\n", '"2","b,c"\n', "\n", "3\n"], id="one line each"),
        pytest.param(
            ["1,a\n", "id,note\n", '2,"b\n\nc"\n', '"3\n","\n""\n"\n'], id="line breaks"
        ),
        pytest.param(
            ["1,a\n", '2,"' + "long\n" * 40 + '"\n'], id="values longer than a block"
        ),
        pytest.param(['"', '""', ",", "\n", "\n", "a", "\r"], id="broken quoting"),
        pytest.param(
            ['"\n', '",\n', ',"\n', '","\n', '"x,"\n', "a\n", "a\n" * 9],
            id="quotes that open or close",
        ),
    ],
)
def test_split_read_matches_whole_file_read(spark, tmp_path, monkeypatch, pieces):
    folder = write_files(
        tmp_path,
        {"t.csv": "id,note\n" + "".join(random.Random(1).choices(pieces, k=1500))},
    )
    expected = _read_ordered_records(spark, folder)
    monkeypatch.setattr(csv_folder, "WHOLE_PART_BYTES", 10)
    monkeypatch.setattr(csv_folder, "LINES_PER_BLOCK", 4)
    split_bytes = (tmp_path / "t.csv").stat().st_size // 13
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        assert _read_ordered_records(spark, folder) == expected


def test_task_buffers_at_most_one_block_plus_one_record(spark, tmp_path, monkeypatch):
    unquoted_records = ["1,plain"] * 500
    records = [
        '0,"ends in a break\n"',
        *unquoted_records,
        '2,"' + "long\n" * 20 + '"',
        *unquoted_records,
        '9,ruler 12"',
    ]
    folder = write_files(tmp_path, {"t.csv": "\n".join(["id,note", *records])})
    monkeypatch.setattr(csv_folder, "WHOLE_PART_BYTES", 10)
    monkeypatch.setattr(csv_folder, "LINES_PER_BLOCK", 8)
    blocks = (
        csv_folder._large_parts_as_blocks(spark, f"{folder}/t.csv", "id,note")
        .dropna(subset="text")
        .collect()
    )
    assert (
        len(blocks) <= 3 and max(block.text.count("\n") for block in blocks) <= 8 + 20
    )
    assert _read_ordered_records(spark, folder) == records


def test_very_long_header_is_read_in_full(spark, tmp_path):
    header = f'id,"{"n" * (17 << 20)}"'
    delivery = read_folder(spark, write_files(tmp_path, {"t.csv": f"{header}\n1,2\n"}))
    assert_rows_equal(delivery.files.select(F.length("header_text")), (len(header),))
    assert_rows_equal(delivery.records.select("record_text"), ("1,2",))


def test_header_is_parsed_across_chunk_boundaries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(filesystem, "FIRST_CHUNK_BYTES", 4)
    monkeypatch.setattr(filesystem, "MAX_CHUNK_BYTES", 1)
    valid_headers = ['abc,"d""\n",,e"f,""', 'abc,"é"', 'abc,""""']
    files = {
        f"{i}.csv": f"{header}\r\n1\r\n"
        for i, header in enumerate([*valid_headers, 'abc,"d"e', 'abc,"d"\r,e'])
    }
    headers = (
        read_folder(spark, write_files(tmp_path, files))
        .files.sort("file_path")
        .collect()
    )
    assert [row.header_text for row in headers] == [*valid_headers, None, None]


@pytest.mark.parametrize(
    "content",
    [b"name\nM\xfcller\n", b'name\n"M\xfcl\nler"\n'],
    ids=["plain", "line break"],
)
@pytest.mark.parametrize("whole_part_bytes", [1, 1000], ids=["large", "small"])
def test_invalid_utf8_bytes_raise_instead_of_being_replaced(
    spark, tmp_path, monkeypatch, content, whole_part_bytes
):
    monkeypatch.setattr(csv_folder, "WHOLE_PART_BYTES", whole_part_bytes)
    (tmp_path / "t.csv").write_bytes(content)
    with pytest.raises(PySparkException, match="not UTF-8"):
        _read_ordered_records(spark, str(tmp_path))


def test_invalid_utf8_lines_are_numbered_across_splits_and_part_files(
    spark, tmp_path, namespace
):
    folder = write_files(
        tmp_path / "in 1",
        {"old/good +1.csv": "a\n\ufffd\n", "t.csv/part-0": "a\n" * 100},
    )
    (tmp_path / "in 1/t.csv/part-1").write_bytes(b'"\n' * 50 + b"\xfc\r\n\n\xfc\r\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "30"}):
        report_df = check_encoding(folder, namespace)
    assert_rows_equal(
        report_df,
        ("old/good +1.csv", 2, 0, None, None, True),
        ("t.csv", 153, 2, 151, "FC0D", False),
    )
    assert_rows_equal(
        namespace.read(BAD_LINES_TABLE),
        ("t.csv", 151, b"\xfc\r"),
        ("t.csv", 153, b"\xfc\r"),
    )


@pytest.mark.parametrize(
    "records", [["1"], ["1", "id", "2"]], ids=["plain", "header repeated"]
)
def test_large_file_with_bom_uses_only_first_line_as_header(
    spark, tmp_path, monkeypatch, records
):
    monkeypatch.setattr(csv_folder, "WHOLE_PART_BYTES", 1)
    folder = write_files(tmp_path, {"t.csv": "\r\n".join([f"{BOM}id", *records])})
    assert _read_ordered_records(spark, folder) == records


def test_unpacked_part_files_include_header_and_preserve_record_order(spark, tmp_path):
    records = [f"{number},x" for number in range(200)]
    data_dir = write_data_folder(
        tmp_path / "data",
        archive({"in/a.csv": ["id,x", *records], "in/zero.csv": [None]}),
    )
    unpack(read_archive(spark, data_dir), str(tmp_path / "out"))

    parts = [
        part.read_text().splitlines()
        for part in sorted((tmp_path / "out/in/a.csv").glob("part-*"))
    ]
    assert len(parts) > 1 and {lines[0] for lines in parts} == {"id,x"}
    assert [line for lines in parts for line in lines[1:]] == records
    assert (tmp_path / "out/in/zero.csv").read_bytes() == b""


def test_unpack_preserves_all_archived_records(spark, tmp_path):
    records = [
        '1,"open',
        'closed",2',
        "bare\nbreak",
        "",
        "cr\r",
        '3,"a\nb"',
        "a,b",
        f"{BOM}4,c",
    ]
    files = {
        "in/_odd: 100%.name.csv": ["a,b", *records],
        "in/only broken.csv": ["a", '"'],
    }
    delivery = read_archive(spark, write_data_folder(tmp_path, archive(files)))
    assert row_multiset(
        read_unpacked(delivery, "in").records.drop("record_id")
    ) == row_multiset(delivery.records.drop("record_id"))


def test_written_csv_is_quoted_only_where_needed(spark, namespace):
    df = texts(spark, "a b", (" plain\\ ", None), ("x,y", 'say "hi"'))
    publish_csv_folder({"t": df.coalesce(1)}, namespace, "out")
    assert [part.read_text() for part in _list_part_files(namespace)] == [
        'a,b\n plain\\ ,\n"x,y","say ""hi"""\n'
    ]


def test_written_csv_is_readable_by_standard_csv_reader(spark, namespace):
    rows = [(first, second) for first in EDGE_CASE_TEXTS for second in EDGE_CASE_TEXTS]
    publish_csv_folder({"t": texts(spark, "a b", *rows)}, namespace, "out")
    actual = Counter()
    for part in _list_part_files(namespace):
        with part.open(newline="", encoding="utf-8") as file:
            actual.update(
                (row["a"], row["b"]) for row in csv.DictReader(file, strict=True)
            )
    assert actual == Counter((first or "", second or "") for first, second in rows)


_CELL_STRATEGY = st.none() | st.text(
    st.sampled_from(['"', ",", "\n", "\r", "\\", " ", "#", "\0", "é", "📘", BOM]),
    max_size=6,
)


@pytest.mark.parametrize("width", [1, 3])
@hypothesis_settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_arbitrary_text_round_trips(spark, tmp_path_factory, width, data):
    rows = [
        (None,) * width,
        *data.draw(
            st.lists(st.tuples(*[_CELL_STRATEGY] * width), min_size=30, max_size=60)
        ),
    ]
    target = Namespace(spark, str(tmp_path_factory.mktemp("csv")))
    publish_csv_folder({"t": texts(spark, list("abc"[:width]), *rows)}, target, "out")
    [file] = read_published_folder(target, "out").csv_files()
    assert_rows_equal(
        file.rows(), *[tuple(cell or None for cell in row) for row in rows]
    )


@pytest.mark.parametrize(
    "stored, complaint",
    [
        ([], "third from 1 to 0"),
        ([("1", "x ")], "text of"),
        ([("1x", None)], "text of"),
    ],
    ids=["row lost", "character added", "character moved"],
)
def test_publish_replaces_previous_folder_unless_reconciliation_fails(
    spark, namespace, monkeypatch, stored, complaint
):
    df = texts(spark, "a b", ("1", "x"))
    original_write_csv = csv_sink.write_csv
    publish_csv_folder({"first": df}, namespace, "out")
    publish_csv_folder({"second": df, "empty": df.limit(0)}, namespace, "out")

    def write_corrupted_csv(source_df, path, header):
        original_write_csv(texts(spark, "a b", *stored), path, header)
        return original_write_csv(source_df, f"{path}.elsewhere", header)

    monkeypatch.setattr(csv_sink, "write_csv", write_corrupted_csv)
    with pytest.raises(ReconciliationError, match=complaint):
        publish_csv_folder({"third": df}, namespace, "out")
    files = read_published_folder(namespace, "out").csv_files()
    assert [(file.stem, file.header) for file in files] == [
        ("empty", ("a", "b")),
        ("second", ("a", "b")),
    ]
