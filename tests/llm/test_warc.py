from __future__ import annotations

import hashlib
import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfload.llm.warc import read_warc, write_warc
from shelfload.operators.frames import create_local_df
from tests.llm.made_up_corpus import random_text
from tests.support import assert_rows_equal

CAPTURED_AT = datetime(2024, 1, 5, tzinfo=UTC)
MENU_HTML = "".join(
    f'<li><a href="/{word}">{word}</a></li>' for word in random_text("menu", 30).split()
)


def _make_pages_df(spark, rows):
    return create_local_df(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(2)


def _make_site_rows(n_pages: int) -> list[tuple]:
    return [
        (
            i,
            f"https://example.org/{i}",
            f"<ul>{MENU_HTML}</ul><p>{random_text(i, 20)}</p>",
        )
        for i in range(n_pages)
    ]


def test_pages_round_trip_and_large_duplicates_become_revisits_of_max_page_id(
    spark, no_broadcasts, tmp_path
):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0"
    refers_to = {1: 30, -2: 30, None: 30}
    rows = [
        *[
            (page_id, "http://example.org/", large_html)
            for page_id in (1, 1, -2, None, 30, 30)
        ],
        *[(page_id, "http://example.org/", small_html) for page_id in (0, 5)],
        (6, None, None),
        (7, "", ""),
        (8, "http://example.org/a b\r\nWARC-Type: é", warc_like_html),
        (9, "http://example.org/long", random_text("long", 200_000)),
    ]
    conflicting_columns_df = _make_pages_df(spark, rows).withColumns(
        dict.fromkeys(["payload", "content", "refers_to"], F.lit(1))
    )
    write_warc(conflicting_columns_df, str(tmp_path / "out"), CAPTURED_AT)
    records_df = read_warc(spark, str(tmp_path / "out"))

    def make_expected_row(page_id: int | None, payload: bytes) -> tuple:
        record_fields = (
            ("revisit", refers_to[page_id], None)
            if page_id in refers_to
            else ("response", None, payload)
        )
        return page_id, *record_fields, len(payload), hashlib.sha1(payload).hexdigest()

    actual_df = records_df.select(
        "page_id",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    assert_rows_equal(
        actual_df,
        *[
            make_expected_row(page_id, (html or "").encode())
            for page_id, _, html in rows
        ],
    )
    urls = dict(records_df.select("page_id", "url").collect())
    assert (urls[6], urls[8]) == (
        "about:invalid",
        "http://example.org/a%20b%0D%0AWARC-Type:%20%C3%A9",
    )


def test_archives_start_with_dictionary_and_records_decompress_independently(
    spark, tmp_path
):
    write_warc(
        _make_pages_df(spark, _make_site_rows(400)),
        str(tmp_path / "out"),
        CAPTURED_AT,
        dictionary_records=200,
        archive_bytes=20_000,
    )
    record_locations = (
        read_warc(spark, str(tmp_path / "out"))
        .select("archive", "offset", "length")
        .sort("offset")
        .collect()
    )
    paths = list((tmp_path / "out").glob("*.warc.zst"))
    assert len(record_locations) == 400 and len(paths) > 2

    for path in paths:
        content = path.read_bytes()
        magic, size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(zstandard.decompress(content[8 : 8 + size]))
        )
        frames = [
            content[offset:][:length]
            for archive, offset, length in record_locations
            if archive.endswith(path.name)
        ]
        records = [decompressor.decompress(frame) for frame in frames]
        assert all(
            record.startswith(b"WARC/1.1\r\n") and record.endswith(b"</p>\r\n\r\n")
            for record in records
        )
        assert decompressor.stream_reader(
            io.BytesIO(content), read_across_frames=True
        ).read() == b"".join(records)
        assert 2 * sum(map(len, frames)) < sum(
            len(zstandard.compress(record, 6)) for record in records
        )


def test_truncated_archive_raises(spark, tmp_path):
    write_warc(
        _make_pages_df(spark, _make_site_rows(4)), str(tmp_path / "out"), CAPTURED_AT
    )
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut/a.warc.zst").write_bytes(
        next((tmp_path / "out").glob("*.warc.zst")).read_bytes()[:-20]
    )
    with pytest.raises(PySparkException, match="ends within the record"):
        read_warc(spark, str(tmp_path / "cut")).collect()


def test_empty_input_writes_no_records_and_existing_output_path_raises(spark, tmp_path):
    write_warc(_make_pages_df(spark, []), str(tmp_path / "out"))
    assert_rows_equal(read_warc(spark, str(tmp_path / "out")))
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        write_warc(_make_pages_df(spark, _make_site_rows(1)), str(tmp_path / "out"))
