"""Derive sanitized, unique table and column names from file names and headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Used when a column or table name contains no letters or digits.
FALLBACK_NAME = "col"


def safe_name(raw: Column) -> Column:
    """An identifier: ' Unit Price ($)' gives unit_price, '2nd' gives _2nd, and '%%' or null gives col."""
    sanitized = F.btrim(F.regexp_replace(raw, r"[^\p{L}\p{N}_]++", "_"), F.lit("_"))
    name = F.lower(F.regexp_replace(sanitized, r"\A(?=\p{N})", "_"))
    return F.coalesce(F.nullif(name, F.lit("")), F.lit(FALLBACK_NAME))


def deduplicate_names(names: Column) -> Column:
    """Make an array of names unique by giving each duplicate the smallest numeric suffix not already in use.

    For example, a, a, a_1 becomes a, a_1, a_1_1.
    """

    def append_unique_name(acc: Column, name: Column) -> Column:
        candidates = F.transform(
            acc, lambda _, index: F.concat_ws("_", name, (index + 1).cast("string"))
        )
        unique_name = F.when(
            F.array_contains(acc, name), F.array_except(candidates, acc)[0]
        ).otherwise(name)
        return F.array_append(acc, unique_name)

    return F.aggregate(names, F.array().cast("array<string>"), append_unique_name)


def column_names(header: Column) -> Column:
    """Return sanitized, unique column names for an array of header fields."""
    return deduplicate_names(F.transform(header, safe_name))


def file_stem(file_path: Column) -> Column:
    """Return the file name without its directory or .csv extension."""
    return F.regexp_replace(F.substring_index(file_path, "/", -1), r"\.csv\z", "")


def file_key(file_path: Column) -> Column:
    """Return a short ASCII key, unique per path, for storing a file's output."""
    slug = F.regexp_replace(F.right(file_path, F.lit(60)), "[^A-Za-z0-9]++", "_")
    return F.concat_ws("-", slug, F.hex(F.xxhash64(file_path)))
