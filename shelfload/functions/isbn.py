"""ISBN-13 normalization, validation and matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfload.functions.casts import is_full_match

ISBN_LENGTH = 13


def _null_unless_13_digits(digits: Column) -> Column:
    return F.when(is_full_match(digits, f"[0-9]{{{ISBN_LENGTH}}}"), digits)


def normalize_isbn(text: Column) -> Column:
    """Strip hyphens and spaces, returning null unless the result is exactly 13 digits."""
    return _null_unless_13_digits(F.translate(text, "- ", ""))


def extract_isbn_digits(text: Column) -> Column:
    """Strip all non-digit characters, returning null unless exactly 13 digits remain."""
    return _null_unless_13_digits(F.regexp_replace(text, "[^0-9]++", ""))


def has_valid_check_digit(digits: Column) -> Column:
    """Return whether the digits, weighted alternately by 1 and 3, sum to a multiple of ten."""
    terms = [
        digits.substr(index + 1, 1).cast("int") * (3 if index % 2 else 1)
        for index in range(ISBN_LENGTH)
    ]
    return sum(terms) % 10 == 0


def one_digit_masks(digits: Column) -> Column:
    """Return the 13 variants with one digit masked. Distinct ISBNs share a mask if they differ in exactly one digit."""
    return F.array(
        *[F.overlay(digits, F.lit("?"), index + 1) for index in range(ISBN_LENGTH)]
    )
