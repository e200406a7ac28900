"""Casts between staged strings and typed values.

Spark's built-in casts are too permissive for a load ('1e3' as a decimal, '2020-01-02 junk' as a
date), so each conversion first validates the entire string against a regex.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    StringType,
    TimestampNTZType,
)

# Placeholders that exports use for missing values.
NULL_TOKENS = ("NULL", "null", "NA", "N/A", "n/a", "NaN", "nan", "None", "<NA>", "#N/A")

PLAIN_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"

ISO_DATE_FORMAT = "yyyy-M-d"
_YEAR = "(?!0000)([0-9]{4})"
_ONE_OR_TWO = "([0-9]{1,2})"
_TWO = "([0-9]{2})"
# Maps each date format to its regex and the replacement that reorders the groups to year-month-day.
DATE_FORMATS = {
    ISO_DATE_FORMAT: (f"{_YEAR}-{_ONE_OR_TWO}-{_ONE_OR_TWO}", None),
    "M/d/yyyy": (f"{_ONE_OR_TWO}/{_ONE_OR_TWO}/{_YEAR}", "$3-$1-$2"),
    "d/M/yyyy": (f"{_ONE_OR_TWO}/{_ONE_OR_TWO}/{_YEAR}", "$3-$2-$1"),
    "d.M.yyyy": (rf"{_ONE_OR_TWO}\.{_ONE_OR_TWO}\.{_YEAR}", "$3-$2-$1"),
    "yyyyMMdd": (f"{_YEAR}{_TWO}{_TWO}", "$1-$2-$3"),
}
# Regex for each timestamp format token. Doubled letters require two digits; each S is a fractional-second digit.
_TIME_TOKEN_PATTERNS = (
    {"yyyy": _YEAR}
    | dict.fromkeys("MdHms", _ONE_OR_TWO)
    | {letter * 2: _TWO for letter in "MdHms"}
)
_TIME_TOKEN_PATTERNS |= {
    "S" * n_digits: f"([0-9]{{{n_digits}}})" for n_digits in range(1, 10)
}


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether all of ``text`` matches ``pattern``. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def blank_to_null(text: Column) -> Column:
    """Trim spaces and return null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


@cache
def _string_array_literal(tokens: tuple[str, ...]) -> Column:
    return F.lit(list(tokens)).cast("array<string>")


def tokens_to_null(text: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    return F.when(~F.array_contains(_string_array_literal(tuple(tokens)), text), text)


def try_decimal(text: Column, precision: int = 10, scale: int = 2) -> Column:
    """Parse trimmed digits with an optional sign and decimal point, rounding half away from zero; null if invalid."""
    trimmed = F.trim(text)
    return F.when(
        is_full_match(trimmed, PLAIN_NUMBER_PATTERN),
        trimmed.try_cast(DecimalType(precision, scale)),
    )


def try_date(text: Column, layouts: Sequence[str] = (ISO_DATE_FORMAT,)) -> Column:
    """Parse trimmed text as a date using the first format in ``layouts`` that succeeds; null if none does."""
    trimmed = F.trim(text)

    def parse_with_format(fmt: str) -> Column:
        pattern, replacement = DATE_FORMATS[fmt]
        iso_text = (
            F.regexp_replace(trimmed, pattern, replacement) if replacement else trimmed
        )
        return F.when(is_full_match(trimmed, pattern), iso_text.try_cast("date"))

    return F.coalesce(*map(parse_with_format, layouts))


def build_timestamp_regex(fmt: str) -> tuple[str, str]:
    """For a layout such as ``M/d/yyyy H:mm``: its pattern, and how its groups are rearranged into ISO order.

    Letters that are meant literally stand in single quotes. Parts of the time of day that it lacks are zero.
    """
    pattern, group_refs = "", {}
    for match in re.finditer(
        r"'(?P<quoted>[^']*)'|(?P<letter>[A-Za-z])(?P=letter)*|.", fmt
    ):
        if not (letter := match["letter"]):
            pattern += re.escape(match["quoted"] or match[0])
        elif match[0] in _TIME_TOKEN_PATTERNS and letter not in group_refs:
            pattern += _TIME_TOKEN_PATTERNS[match[0]]
            group_refs[letter] = f"${len(group_refs) + 1}"
        else:
            raise ValueError(
                f"the layout {fmt} has an unknown or repeated part {match[0]}"
            )
    if not group_refs.keys() >= set("yMd"):
        raise ValueError(f"the layout {fmt} needs a year, a month and a day")
    return pattern, "{y}-{M}-{d} {H}:{m}:{s}.{S}".format_map(
        dict.fromkeys("HmsS", "0") | group_refs
    )


def try_parse_timestamp(text: Column, layouts: Sequence[str]) -> Column:
    """Parse trimmed text as TIMESTAMP_NTZ using the first format in ``layouts`` that succeeds; null if none does."""
    trimmed = F.trim(text)

    def parse_with_format(fmt: str) -> Column:
        pattern, replacement = build_timestamp_regex(fmt)
        iso_text = F.regexp_replace(trimmed, rf"\A{pattern}\z", replacement)
        return F.when(
            is_full_match(trimmed, pattern), iso_text.try_cast(TimestampNTZType())
        )

    return F.coalesce(*map(parse_with_format, layouts))


def format_year_month(date: Column) -> Column:
    """Format a date as yyyy-MM."""
    return F.substring(date.cast("string"), 1, 7)


def is_cast_failure(text: Column, converted: Column) -> Column:
    """Return whether a cast produced null from a non-blank string."""
    return converted.isNull() & blank_to_null(text).isNotNull()


def _raise_on_cast_failure(converted: Column, text: Column) -> Column:
    error_expr = F.raise_error(F.concat(F.lit("not a valid date: "), text))
    return F.coalesce(converted, F.when(blank_to_null(text).isNotNull(), error_expr))


def strict_date(text: Column, layouts: Sequence[str] = (ISO_DATE_FORMAT,)) -> Column:
    """Like ``try_date``, but fail the job if a non-blank value cannot be parsed."""
    return _raise_on_cast_failure(try_date(text, layouts), text)


def strict_datetime(
    text: Column, layouts: Sequence[str] = ("yyyy-M-d H:m:s", ISO_DATE_FORMAT)
) -> Column:
    """Like ``try_parse_timestamp``, but fail the job if a non-blank value cannot be parsed."""
    return _raise_on_cast_failure(try_parse_timestamp(text, layouts), text)


def try_convert(text: Column, data_type: DataType) -> Column:
    """Cast to ``data_type``, returning null on failure. Values are unchanged if the target type is string."""
    if isinstance(data_type, StringType):
        return text.cast("string")
    if isinstance(data_type, DecimalType):
        return try_decimal(text, data_type.precision, data_type.scale)
    if isinstance(data_type, DateType):
        return try_date(text)
    return blank_to_null(text).try_cast(data_type)


def cast_to_string(value: Column, data_type: DataType) -> Column:
    """Cast a typed value to a string.

    Timestamps get six fractional digits. Doubles with a magnitude between 1e-4 and 1e16 are written
    without scientific notation, which ``try_decimal`` rejects.
    """
    text = value.cast("string")
    if isinstance(data_type, TimestampNTZType):
        # Formatting would apply the session time zone and shift timestamps that fall in a DST gap.
        return F.rpad(
            F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))),
            26,
            "0",
        )
    if not isinstance(data_type, DoubleType):
        return text
    fixed_point = F.regexp_replace(
        value.try_cast("decimal(38,21)").cast("string"), r"(?<=[0-9])0+\z", ""
    )
    return F.when(
        text.contains("E") & F.abs(value).between(1e-4, 1e16), fixed_point
    ).otherwise(text)
