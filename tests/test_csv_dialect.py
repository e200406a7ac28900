"""Tests for the CSV dialect patterns, checked against Python's strict CSV reader on synthetic records."""

from __future__ import annotations

import csv
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfload.functions import csv_dialect
from tests.made_up_data import BOM
from tests.support import evaluate_column_function


def _parse_values(record: Column) -> Column:
    return F.transform(csv_dialect.split_fields(record), csv_dialect.field_value)


def _parse_strict_csv(record: str) -> list[str | None] | None:
    try:
        return [value or None for value in next(csv.reader([record], strict=True))]
    except csv.Error:
        return None


def test_parsing_matches_strict_reader_for_all_short_records(spark):
    records = [
        "".join(characters)
        for length in range(1, 7)
        for characters in product('", \\', repeat=length)
    ]
    assert evaluate_column_function(spark, _parse_values, records) == {
        record: _parse_strict_csv(record) for record in records
    }


def test_very_long_values_parse_without_stack_overflow(spark):
    value = 'a "quoted", piece\n' * 50_000
    record = '1,"' + value.replace('"', '""') + '",' + "," * 20_000
    assert evaluate_column_function(spark, _parse_values, [record])[record] == [
        "1",
        value,
        *[None] * 20_001,
    ]


def test_header_fields_returns_null_for_missing_empty_or_malformed_header(spark):
    expected = {
        f'{BOM}"a,b",,c': ["a,b", None, "c"],
        ",": [None, None],
        None: None,
        "": None,
        BOM: None,
        '"a': None,
    }
    assert (
        evaluate_column_function(spark, csv_dialect.header_fields, expected) == expected
    )


def test_record_classification(spark):
    def classify_record(record: Column) -> Column:
        return csv_dialect.verdict(record, csv_dialect.split_fields(record), F.lit(2))

    expected = {
        "a,": "well_formed",
        "": "blank",
        " ": "too_few",
        "a,b,": "too_many",
        '"a"b,c': "bad_quoting",
    }
    assert evaluate_column_function(spark, classify_record, expected) == expected


def test_unclosed_quote_does_not_consume_subsequent_records(spark):
    expected = {
        '1,"two\nlines"\n\n2,b': ['1,"two\nlines"', "", "2,b"],
        '1,"open\n2,b\n3,"c"\n': ['1,"open', "2,b", '3,"c"'],
        "": [],
    }
    assert (
        evaluate_column_function(spark, csv_dialect.split_records, expected) == expected
    )
