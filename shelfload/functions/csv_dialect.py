"""Column expressions for parsing the CSV dialect.

Fields are comma-delimited. A field that starts with a double quote is quoted: it may contain commas and
line breaks, and quotes are escaped by doubling. Everything else is literal, and an empty field is null.

Spark's CSV reader repairs malformed quoting instead of reporting it, and cannot split files with
multiline values, so records are split and validated with these regexes instead. All their
quantifiers are possessive, so values of any length are matched without backtracking or recursion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfload.functions.casts import is_full_match

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

WELL_FORMED, BLANK = "well_formed", "blank"
BAD_QUOTING = "bad_quoting"
TOO_FEW = "too_few"
TOO_MANY = "too_many"
MALFORMED_STATUSES = (BAD_QUOTING, TOO_FEW, TOO_MANY)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")[^,]*+)'
_SIMPLE_FIELD = r'(?:"[^",]*+"|[^",]*+)'
_MULTILINE_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")[^,\n]*+)'
_END_OF_INPUT = r"(?![\s\S])"

# A raw record with valid quoting. Line feeds may appear only inside quoted fields.
WELL_FORMED_RECORD = rf"{_MULTILINE_FIELD}(?:,{_MULTILINE_FIELD})*+"
# A prefix of a well-formed record. The group captures its last, possibly incomplete, field.
PARTIAL_RECORD = rf'(?:{_MULTILINE_FIELD},)*+({_MULTILINE_FIELD}\r?|"{_QUOTED_CONTENT})'
_UNCLOSED_QUOTE_RECORD = f'(?:{_FIELD},)*+"{_QUOTED_CONTENT}'


def strip_byte_order_mark(text: Column) -> Column:
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def split_fields(record: Column) -> Column:
    """Split a record into an array of raw fields to be parsed with ``field_value``; null if its quoting is invalid.

    Most records have no quotes, or only redundant ones, and can simply be split on commas.
    """
    has_only_redundant_quotes = is_full_match(
        record, f"{_SIMPLE_FIELD}(?:,{_SIMPLE_FIELD})*+"
    )
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return (
        F.when(~record.contains('"'), F.split(record, ","))
        .when(has_only_redundant_quotes, F.split(F.replace(record, F.lit('"')), ","))
        .when(is_full_match(record, f"{_FIELD}(?:,{_FIELD})*+"), raw_fields)
    )


def unquoted(field: Column) -> Column:
    content = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), content).otherwise(field)


def field_value(field: Column) -> Column:
    """Unquote a field from ``split_fields``, returning null if it is empty.

    Applying this to the whole array would require a lambda, which disables codegen for the parsing expression.
    """
    return F.when(~field.isin("", '""'), unquoted(field))


def header_fields(header_text: Column) -> Column:
    """Parse column names from a header record, returning null if it is missing, empty or malformed."""
    text = strip_byte_order_mark(header_text)
    return F.when(text != "", F.transform(split_fields(text), field_value))


def verdict(record: Column, fields: Column, n_columns: Column) -> Column:
    """Classify a record as well-formed, blank or malformed (bad quoting, too few fields or too many fields)."""
    return (
        F.when(record == "", BLANK)
        .when(fields.isNull(), BAD_QUOTING)
        .when(F.size(fields) < n_columns, TOO_FEW)
        .when(F.size(fields) > n_columns, TOO_MANY)
        .otherwise(WELL_FORMED)
    )


def split_records(text: Column) -> Column:
    """Split text that starts at a record boundary into records, without their terminating line feeds.

    A line whose quoting never forms a valid record is returned on its own, so that it cannot consume
    the valid records that follow.
    """
    pattern = (
        rf"(?!{_END_OF_INPUT})({WELL_FORMED_RECORD}\r?|[^\n]*+)(?:\n|{_END_OF_INPUT})"
    )
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def has_unclosed_quote(line: Column) -> Column:
    """Return whether the line, parsed as the start of a record, ends inside a quoted field."""
    return line.contains('"') & is_full_match(line, _UNCLOSED_QUOTE_RECORD)


def classify_line(line: Column) -> Column:
    """Return a one-letter code for the line's effect on a record with an open quoted field.

    The line continues (c), ends (e) or breaks (b) the record. The code is uppercase if ``has_unclosed_quote`` is true.
    """
    line_code = (
        F.when(
            ~line.contains('"')
            | is_full_match(line, f'{_QUOTED_CONTENT}(?:",{_UNCLOSED_QUOTE_RECORD})?'),
            "c",
        )
        .when(is_full_match(line, rf'{_QUOTED_CONTENT}"(?:,{_FIELD})*+\r?'), "e")
        .otherwise("b")
    )
    return F.when(has_unclosed_quote(line), F.upper(line_code)).otherwise(line_code)


def count_continuation_lines(line_codes: Column) -> Column:
    """Count the leading lines that would continue an open record, given concatenated ``classify_line`` codes."""
    return F.length(F.regexp_extract(line_codes, r"\A[cC]*+", 0))


def ends_in_open_record(line_codes: Column, starts_inside: bool) -> Column:
    """Return whether ``split_records`` is mid-record after lines with these codes, assuming a later line ends it."""
    complete_record_pattern = r"[CEB][cC]*+[eE]|(?![CEB][cC]*+\z)."
    return F.concat(F.lit("C" if starts_inside else ""), line_codes).rlike(
        rf"\A(?:{complete_record_pattern})*+."
    )
