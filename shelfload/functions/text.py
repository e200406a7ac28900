"""Text normalization expressions for matching and comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfload.functions.casts import blank_to_null


def label(text: Column) -> Column:
    """Trim and lowercase the text, returning null if it is blank."""
    return F.lower(blank_to_null(text))


def folded(text: Column) -> Column:
    """Like ``label``, but also collapse consecutive spaces."""
    return F.regexp_replace(label(text), " {2,}", " ")


def loose_key(text: Column) -> Column:
    """Normalize a key to emulate a database collation that ignores case and trailing spaces."""
    return F.lower(F.rtrim(text))


def shape(text: Column) -> Column:
    """Replace each run of letters with A and each run of ASCII digits with 9: 'L0042 ' becomes 'A9 '."""
    return F.regexp_replace(F.regexp_replace(text, r"\p{L}++", "A"), "[0-9]++", "9")


def digit_form(text: Column) -> Column:
    """Replace each ASCII digit with 9: 'L0042' becomes 'L9999'."""
    return F.translate(text, "012345678", "999999999")


def words(text: Column) -> Column:
    """Return the distinct lowercase words in the text."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]++"), 0)
    )


def stored_length(text: Column) -> Column:
    """Return the length checked against a column's limit: code points, excluding trailing spaces."""
    return F.length(F.rtrim(text))
