"""DuckDB SQL fragments shared by the reference queries.

Table schemas and rules are deliberately duplicated here, so that a bug in the table definitions or
the Spark expressions shows up as a result mismatch.
"""

from __future__ import annotations

from collections.abc import Iterable

STAGED_COLUMNS = {
    "branch": ["branch_id", "manager_id", "branch_address", "contact_no"],
    "employees": ["emp_id", "emp_name", "position", "salary", "branch_id"],
    "books": [
        "isbn",
        "book_title",
        "category",
        "rental_price",
        "status",
        "author",
        "publisher",
    ],
    "members": ["member_id", "member_name", "member_address", "reg_date"],
    "issued_status": [
        "issued_id",
        "issued_member_id",
        "issued_book_name",
        "issued_date",
        "issued_book_isbn",
        "issued_emp_id",
    ],
    "return_status": [
        "return_id",
        "issued_id",
        "return_book_name",
        "return_date",
        "return_book_isbn",
    ],
}
FINAL_COLUMNS = STAGED_COLUMNS | {
    "return_status": ["return_id", "issued_id", "return_date"]
}
PRIMARY_KEYS = {table: columns[0] for table, columns in STAGED_COLUMNS.items()}
AMOUNT_COLUMNS = {"employees": "salary", "books": "rental_price"}
DATE_COLUMNS = {
    "members": "reg_date",
    "issued_status": "issued_date",
    "return_status": "return_date",
}
LENGTH_LIMITS = {
    "branch": {
        "branch_id": 10,
        "manager_id": 10,
        "branch_address": 100,
        "contact_no": 20,
    },
    "employees": {"emp_id": 10, "emp_name": 50, "position": 50, "branch_id": 10},
    "books": {
        "isbn": 20,
        "book_title": 100,
        "category": 50,
        "status": 20,
        "author": 100,
        "publisher": 100,
    },
    "members": {"member_id": 10, "member_name": 50, "member_address": 100},
    "issued_status": {
        "issued_id": 10,
        "issued_member_id": 10,
        "issued_book_name": 100,
        "issued_book_isbn": 20,
        "issued_emp_id": 10,
    },
    "return_status": {"return_id": 10, "issued_id": 10},
}
# Each entry is (child table, child column, parent table).
FOREIGN_KEYS = [
    ("employees", "branch_id", "branch"),
    ("issued_status", "issued_member_id", "members"),
    ("issued_status", "issued_book_isbn", "books"),
    ("issued_status", "issued_emp_id", "employees"),
    ("return_status", "issued_id", "issued_status"),
]


def union(queries: Iterable[str]) -> str:
    return "\nUNION ALL ".join(f"({query})" for query in queries)


def names(columns: Iterable[str]) -> str:
    return ", ".join(f'"{column}"' for column in columns)


def total(expr: str) -> str:
    return f"CAST(coalesce(sum({expr}), 0) AS BIGINT)"


def day(text: str) -> str:
    trimmed = f"trim({text}, ' ')"
    is_iso = f"regexp_full_match({trimmed}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND {trimmed} NOT LIKE '0000%'"
    return f"(CASE WHEN {is_iso} THEN TRY_CAST({trimmed} AS DATE) END)"


def amount(text: str) -> str:
    trimmed = f"trim({text}, ' ')"
    is_number = rf"regexp_full_match({trimmed}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')"
    truncated = rf"TRY_CAST(regexp_replace({trimmed}, '(\.[0-9]{{3}}).*', '\1') AS DECIMAL(18,3))"
    return f"(CASE WHEN {is_number} THEN TRY_CAST(round({truncated}, 2) AS DECIMAL(10,2)) END)"


def label(text: str) -> str:
    return f"nullif(lower(trim({text}, ' ')), '')"


def normalize_text(text: str) -> str:
    return f"regexp_replace({label(text)}, ' +', ' ', 'g')"


def shape(text: str) -> str:
    return rf"regexp_replace(regexp_replace({text}, '\p{{L}}+', 'A', 'g'), '[0-9]+', '9', 'g')"


def deduplicated_rows(table: str) -> str:
    """Build a subquery for the table's distinct rows, excluding null keys and keys with conflicting rows."""
    key = PRIMARY_KEYS[table]
    distinct_sql = (
        f"SELECT * FROM (SELECT DISTINCT * FROM {table}) WHERE {key} IS NOT NULL"
    )
    return f"({distinct_sql} QUALIFY count(*) OVER (PARTITION BY {key}) = 1)"


def is_in(expr: str, table: str, column: str) -> str:
    """Build an ``IN`` predicate that evaluates to false instead of null."""
    return f"coalesce({expr} IN (SELECT {column} FROM {table}), false)"


def too_long(table: str) -> str:
    exceeds_limit = " OR ".join(
        f"""length(rtrim("{name}", ' ')) > {limit}"""
        for name, limit in LENGTH_LIMITS[table].items()
    )
    return f"coalesce({exceeds_limit}, false)"


def valid_rows(table: str) -> str:
    return f"(SELECT * FROM {deduplicated_rows(table)} WHERE NOT {too_long(table)})"


def candidate_rows(table: str, prefix: str = "") -> str:
    """Build a subquery for a staged table, excluding orphan returns. ``prefix`` is prepended to every table name."""
    has_loan = is_in("issued_id", f"{prefix}issued_status", "issued_id")
    return f"(SELECT * FROM {prefix}{table} WHERE {has_loan if table == 'return_status' else 'true'})"


def flag_violations(table: str, prefix: str = "") -> str:
    """Build a subquery that adds ``bad_key``, ``too_long`` and ``orphan`` flags to a table's candidate rows."""
    key = PRIMARY_KEYS[table]
    orphan_conditions = [
        f"({column} IS NOT NULL AND NOT {is_in(column, prefix + parent, PRIMARY_KEYS[parent])})"
        for child, column, parent in FOREIGN_KEYS
        if child == table
    ]
    return f"""(
        SELECT *, {key} IS NULL OR count(*) OVER (PARTITION BY {key}) > 1 AS bad_key,
               {too_long(table)} AS too_long, {" OR ".join(orphan_conditions) or "false"} AS orphan
        FROM {candidate_rows(table, prefix)})"""


CELLS = union(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, "{column}" AS cell_text FROM {table}"""
    for table, columns in STAGED_COLUMNS.items()
    for column in columns
)

_FIELD_PATTERN = """("([^"]|"")*"|[^,"][^,]*|)"""


def _split_fields(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN list_transform(
        regexp_extract_all(',' || {text}, ',{_FIELD_PATTERN}', 1),
        lambda f: nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')) END"""


def safe_name(text: str) -> str:
    sanitized = rf"trim(regexp_replace({text}, '[^\p{{L}}\p{{N}}_]+', '_', 'g'), '_')"
    return rf"coalesce(nullif(lower(regexp_replace({sanitized}, '^(\p{{N}})', '_\1')), ''), 'col')"


# CTEs over the CSV archive: headers, column positions and parsed records.
PARSED_CSV = f"""
    unmarked AS (SELECT file_path, regexp_replace(header_text, '^' || chr(65279), '') AS text FROM csv_files),
    headers AS (
        SELECT * FROM (SELECT file_path, {_split_fields("text")} AS header FROM unmarked WHERE text <> '')
        WHERE header IS NOT NULL),
    positions AS (
        SELECT file_path, CAST(generate_subscripts(header, 1) AS INT) AS column_no, unnest(header) AS raw_name
        FROM headers),
    split AS (
        SELECT r.*, len(header) AS n_columns, {_split_fields("record_text")} AS fields
        FROM csv_records r JOIN headers USING (file_path)),
    records AS (
        SELECT *, record_text <> '' AND coalesce(len(fields) = n_columns, false) AS well_formed,
               record_text <> '' AND NOT well_formed AS malformed
        FROM split)"""
