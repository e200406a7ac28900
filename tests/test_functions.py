"""Tests for casts, name normalization and text functions. All malformed values are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import DoubleType, LongType

from shelfload.functions import casts, isbn, text
from shelfload.functions.names import file_key, safe_name
from shelfload.functions.widths import recommended_width
from shelfload.operators.csv_checks import normalize_columns
from tests.support import evaluate_column_function, settings


def test_blank_to_null_treats_only_spaces_as_blank(spark):
    expected = {
        None: None,
        "": None,
        "   ": None,
        " a ": "a",
        "\t": "\t",
        "\N{NO-BREAK SPACE}": "\N{NO-BREAK SPACE}",
    }
    assert evaluate_column_function(spark, casts.blank_to_null, expected) == expected


def test_tokens_to_null_requires_exact_match(spark):
    expected = {
        "NULL": None,
        "#N/A": None,
        None: None,
        " NULL": " NULL",
        "Null": "Null",
    }
    assert evaluate_column_function(spark, casts.tokens_to_null, expected) == expected
    assert evaluate_column_function(
        spark, lambda value: casts.tokens_to_null(value, ()), ["NULL"]
    ) == {"NULL": "NULL"}


def test_try_decimal_rounds_half_away_from_zero(spark):
    expected = {
        " 5 ": "5",
        "5.": "5",
        ".75": "0.75",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "99999999.99": "99999999.99",
    }
    assert evaluate_column_function(spark, casts.try_decimal, expected) == {
        raw: Decimal(value) for raw, value in expected.items()
    }


def test_try_decimal_returns_null_for_invalid_input(spark):
    invalid = [
        None,
        "",
        " ",
        ".",
        "$5",
        "1,000",
        "1e3",
        "5\n",
        "5\t",
        "NaN",
        "٣",
        "99999999.995",
        "9" * 60,
    ]
    assert evaluate_column_function(spark, casts.try_decimal, invalid) == dict.fromkeys(
        invalid
    )


def test_try_date_parses_only_complete_valid_dates(spark):
    valid = {
        " 2020-1-5 ": date(2020, 1, 5),
        "2020-02-29": date(2020, 2, 29),
        "0001-1-1": date(1, 1, 1),
    }
    invalid = [
        None,
        "",
        "2020",
        "2020-01",
        "2021-02-29",
        "2020-01-02 junk",
        "2020-01-02\t",
        "0000-01-01",
        "20-1-1",
    ]
    assert evaluate_column_function(
        spark, casts.try_date, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_try_date_tries_formats_in_order(spark):
    expected = {
        "3/4/2020": date(2020, 3, 4),
        "13/4/2020": date(2020, 4, 13),
        "2020-01-01": None,
    }
    assert (
        evaluate_column_function(
            spark,
            lambda value: casts.try_date(value, ["M/d/yyyy", "d/M/yyyy"]),
            expected,
        )
        == expected
    )


def test_strict_casts_allow_missing_values(spark):
    dates = {"2020-1-5": date(2020, 1, 5), " ": None, None: None}
    assert evaluate_column_function(spark, casts.strict_date, dates) == dates
    timestamps = {
        "2020-1-5": datetime(2020, 1, 5),
        "2020-01-05 7:08:09": datetime(2020, 1, 5, 7, 8, 9),
        None: None,
    }
    assert (
        evaluate_column_function(spark, casts.strict_datetime, timestamps) == timestamps
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("strict", [casts.strict_date, casts.strict_datetime])
@pytest.mark.parametrize("junk", ["2020-02-30", "2020-01-02 junk"])
def test_strict_casts_raise_on_invalid_date(spark, ansi, strict, junk):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException, match=junk
    ):
        evaluate_column_function(spark, strict, [junk])


def test_cast_to_string_formats_numbers_in_plain_notation(spark):
    doubles = {
        7.0: "7.0",
        12345678.5: "12345678.5",
        2e7: "20000000.0",
        0.0005: "0.0005",
        None: None,
    }
    assert (
        evaluate_column_function(
            spark,
            lambda value: casts.cast_to_string(value, DoubleType()),
            doubles,
            "double",
        )
        == doubles
    )
    assert evaluate_column_function(
        spark, lambda value: casts.cast_to_string(value, LongType()), [99901], "bigint"
    ) == {99901: "99901"}


def test_safe_name_is_idempotent(spark):
    expected = {
        " Unit Price ($)": "unit_price",
        "2nd": "_2nd",
        "%%": "col",
        None: "col",
        "Größe": "größe",
    }
    assert evaluate_column_function(spark, safe_name, expected) == expected
    assert (
        evaluate_column_function(
            spark, lambda name: safe_name(safe_name(name)), expected
        )
        == expected
    )


@pytest.mark.parametrize(
    "header, expected",
    [
        ("a A a", "a a_1 a_2"),
        ("a A a_1", "a a_1 a_1_1"),
        ("a_1 a a", "a_1 a a_2"),
        ("% col ?", "col col_1 col_2"),
    ],
)
def test_duplicate_column_names_get_numeric_suffixes(spark, header, expected):
    df = spark.range(1).select("id", "id", "id").toDF(*header.split())
    assert normalize_columns(df).columns == expected.split()


def test_file_keys_are_unique_for_similar_paths(spark):
    keys = evaluate_column_function(
        spark, file_key, ["a/b.csv", "a_b.csv", "A/B.csv", "é.csv", "è.csv"]
    )
    assert len({key.lower() for key in keys.values()}) == len(keys)


def test_recommended_width_boundaries(spark):
    expected = {
        0: 50,
        39: 50,
        40: 100,
        77: 100,
        78: 255,
        196: 255,
        197: 500,
        1540: 4000,
        3077: 4000,
        3078: None,
    }
    assert (
        evaluate_column_function(spark, recommended_width, expected, "int") == expected
    )


@pytest.mark.parametrize(
    "form, expected",
    [
        (text.folded, {"  Red   KITE ": "red kite", " ": None, "a\tb": "a\tb"}),
        (text.loose_key, {" L1  ": " l1", "": ""}),
        (text.shape, {"L0042 ": "A9 ", "Кот-1": "A-9", "": "", "٣": "٣"}),
        (text.digit_form, {"L0042": "L9999", "٣": "٣"}),
        (text.stored_length, {" a  ": 2, "📘": 1, None: None}),
    ],
)
def test_text_functions(spark, form, expected):
    assert evaluate_column_function(spark, form, expected) == expected


def test_isbn_check_digit(spark):
    expected = {
        "979-0-0000-0000-1": True,
        "979 0000000001": True,
        "979-0-0000-0000-2": False,
        "x9790000000001": None,
    }
    assert (
        evaluate_column_function(
            spark,
            lambda value: isbn.has_valid_check_digit(isbn.normalize_isbn(value)),
            expected,
        )
        == expected
    )
