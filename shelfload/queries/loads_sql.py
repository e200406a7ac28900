"""DuckDB SQL equivalents of the jobs in ``loads``."""

from shelfload.queries.shared_sql import (
    AMOUNT_COLUMNS,
    DATE_COLUMNS,
    PRIMARY_KEYS,
    LENGTH_LIMITS,
    FOREIGN_KEYS,
    STAGED_COLUMNS,
    amount,
    candidate_rows,
    day,
    is_in,
    names,
    flag_violations,
    valid_rows,
    too_long,
    union,
)

_CAST_COLUMNS = AMOUNT_COLUMNS | DATE_COLUMNS
_CAST_EXPRESSIONS = {
    table: (amount if table in AMOUNT_COLUMNS else day)(column)
    for table, column in _CAST_COLUMNS.items()
}
_CAST_FAILED = {
    table: f"trim({column}, ' ') <> '' AND {_CAST_EXPRESSIONS[table]} IS NULL"
    for table, column in _CAST_COLUMNS.items()
}

LOAD_BRANCH = "SELECT branch_id, manager_id, branch_address, contact_no FROM branch"
LOAD_EMPLOYEES = f"SELECT * REPLACE ({amount('salary')} AS salary) FROM employees"
LOAD_BOOKS = f"SELECT * REPLACE ({amount('rental_price')} AS rental_price) FROM books"
LOAD_MEMBERS = f"SELECT * REPLACE ({day('reg_date')} AS reg_date) FROM members"
LOAD_ISSUED_STATUS = (
    f"SELECT * REPLACE ({day('issued_date')} AS issued_date) FROM issued_status"
)
LOAD_RETURN_STATUS = f"""
    SELECT return_id, issued_id, {day("return_date")} AS return_date FROM {candidate_rows("return_status")}"""

LOAD_RETURNS_LOOSE_KEYS = f"""
    WITH loans AS (
        SELECT lower(rtrim(issued_id, ' ')) AS loose, list(DISTINCT issued_id) AS spellings
        FROM issued_status GROUP BY 1)
    SELECT return_id, r.issued_id AS staged_issued_id,
           CASE WHEN list_contains(spellings, r.issued_id) THEN r.issued_id ELSE list_min(spellings) END AS issued_id,
           {day("return_date")} AS return_date
    FROM return_status r JOIN loans ON loose = lower(rtrim(r.issued_id, ' '))"""

_AUDITS = union(f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_staged,
           (SELECT count(*) FROM {table}) - count(*) AS n_dropped, count(*) AS n_candidate,
           count(*) FILTER ({_CAST_FAILED.get(table, "false")}) AS n_cast_lost, count(*) FILTER (bad_key) AS n_bad_key,
           count(*) FILTER (too_long) AS n_too_long, count(*) FILTER (orphan) AS n_orphan
    FROM {flag_violations(table)}""" for table in PRIMARY_KEYS)
REFRESH_ALL = f"SELECT *, sum(n_bad_key + n_too_long + n_orphan) OVER () = 0 AS published FROM ({_AUDITS})"


def _violation_sql(
    table: str, column: str, kind: str, predicate: str, constraint_name: str = "NULL"
) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS kind, {constraint_name}::VARCHAR AS constraint_name,
           count(*) AS n_rows, count(DISTINCT "{column}") AS n_values, min("{column}") AS first_value
    FROM checked_{table} WHERE {predicate} HAVING count(*) > 0"""


_VIOLATION_QUERIES = [
    *[
        _violation_sql(table, key, "primary", "bad_key")
        for table, key in PRIMARY_KEYS.items()
    ],
    *[
        _violation_sql(
            child,
            key,
            "foreign",
            f"{key} NOTNULL AND NOT {is_in(key, parent, PRIMARY_KEYS[parent])}",
            f"'FK_{child}_{parent}'",
        )
        for child, key, parent in FOREIGN_KEYS
    ],
    *[
        _violation_sql(
            table, column, "length", f"""length(rtrim("{column}", ' ')) > {limit}"""
        )
        for table, limits in LENGTH_LIMITS.items()
        for column, limit in limits.items()
    ],
]
REFRESH_REFUSAL_REASONS = f"""
    WITH {", ".join(f"checked_{table} AS {flag_violations(table)}" for table in PRIMARY_KEYS)} {union(_VIOLATION_QUERIES)}"""

REFRESH_RESUME = union(f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, count({_CAST_EXPRESSIONS.get(table, "NULL")}) AS n_typed,
           {2 if table in ("issued_status", "return_status") else 1} AS written_in_run
    FROM {candidate_rows(table)}""" for table in PRIMARY_KEYS)


def _outcomes_cte(table: str) -> str:
    key = PRIMARY_KEYS[table]
    all_columns = names(STAGED_COLUMNS[table])
    orphan_predicates = [
        f"""({column} IS NOT NULL OR {table == "return_status"})
            AND NOT {is_in(column, f"decided_{parent} WHERE outcome = 'loaded'", "row_key")}"""
        for child, column, parent in FOREIGN_KEYS
        if child == table
    ]
    return f"""
    decided_{table} AS (
        SELECT {key} AS row_key,
               CASE WHEN {key} IS NULL THEN 'null_key'
                    WHEN row_number() OVER (PARTITION BY {all_columns}) > 1 THEN 'repeat'
                    WHEN count(*) OVER (PARTITION BY {key}) > count(*) OVER (PARTITION BY {all_columns})
                         THEN 'key_conflict'
                    WHEN {too_long(table)} THEN 'too_long'
                    WHEN {" OR ".join(orphan_predicates) or "false"} THEN 'orphan'
                    ELSE 'loaded' END AS outcome
        FROM {table})"""


REFRESH_WITH_QUARANTINE = f"""
    WITH {", ".join(map(_outcomes_cte, PRIMARY_KEYS))}
    SELECT table_name, outcome, count(*) AS n_rows
    FROM ({union(f"SELECT '{table}' AS table_name, outcome FROM decided_{table}" for table in PRIMARY_KEYS)}) GROUP BY ALL"""


def _loadable_rows_sql(table: str, prefix: str, key_template: str = "{}") -> str:
    """Build SQL for valid rows whose foreign keys match ``<prefix><parent>``, with ``key_template`` on both sides."""
    match_predicates = [
        f"""({column} IS NULL AND {table != "return_status"}
             OR {is_in(key_template.format(column), prefix + parent, key_template.format(PRIMARY_KEYS[parent]))})"""
        for child, column, parent in FOREIGN_KEYS
        if child == table
    ]
    return f"SELECT * FROM {valid_rows(table)} WHERE {' AND '.join(match_predicates) or 'true'}"


_LOOSE_KEY_TEMPLATE = "lower(rtrim({}, ' '))"
_MATCH_COUNTS = union(f"""
    SELECT '{child}' AS child_table, '{column}' AS child_column, count(*) - count({column}) AS n_null,
           count(*) FILTER (exactly) AS n_exact, count(*) FILTER (loosely AND NOT exactly) AS n_loose,
           count({column}) FILTER (NOT loosely) AS n_orphan, (SELECT count(*) FROM loaded_{child}) AS n_loaded
    FROM (SELECT *, {is_in(column, f"loaded_{parent}", PRIMARY_KEYS[parent])} AS exactly,
                 {is_in(_LOOSE_KEY_TEMPLATE.format(column), f"loaded_{parent}", _LOOSE_KEY_TEMPLATE.format(PRIMARY_KEYS[parent]))} AS loosely
          FROM {valid_rows(child)})""" for child, column, parent in FOREIGN_KEYS)
REFRESH_LOOSE_KEYS = f"""
    WITH {", ".join(f"loaded_{table} AS ({_loadable_rows_sql(table, 'loaded_', _LOOSE_KEY_TEMPLATE)})" for table in PRIMARY_KEYS)} {_MATCH_COUNTS}"""

_LATE_ARRIVALS = {
    "members": f"""
        UNION ALL SELECT * FROM (SELECT DISTINCT * FROM members_next) WHERE member_id IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY member_id) = 1 AND NOT {too_long("members")}""",
    "books": f"""
        UNION ALL SELECT {names(STAGED_COLUMNS["books"])} FROM book_updates WHERE isbn IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY exported_at DESC, update_id DESC) = 1
                AND NOT {too_long("books")}""",
}
_REPLAYED = union(
    f"""
    SELECT DISTINCT '{table}' AS table_name, {key} AS key_value,
           CASE WHEN {table in _LATE_ARRIVALS} THEN 'added'
                WHEN {is_in(key, f"second_{table}", key)} THEN 'released' ELSE 'waiting' END AS outcome
    FROM {f"second_{table}" if table in _LATE_ARRIVALS else valid_rows(table)} WHERE NOT {is_in(key, f"first_{table}", key)}"""
    for table, key in PRIMARY_KEYS.items()
)
REPLAY_QUARANTINE = f"""
    WITH {", ".join(f"first_{table} AS ({_loadable_rows_sql(table, 'first_')})" for table in PRIMARY_KEYS)},
         {", ".join(f"second_{table} AS ({_loadable_rows_sql(table, 'second_')} {_LATE_ARRIVALS.get(table, '')})" for table in PRIMARY_KEYS)}
    {_REPLAYED}"""

STRICT_DATE_CHECK = union(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
           count(*) FILTER (coalesce(trim({column}, ' '), '') = '') AS n_missing, count({day(column)}) AS n_valid,
           count(*) FILTER ({_CAST_FAILED[table]}) AS n_invalid, min({column}) FILTER ({_CAST_FAILED[table]}) AS first_invalid,
           min({day(column)}) AS min_date, max({day(column)}) AS max_date, n_invalid = 0 AS accepted
    FROM {table}""" for table, column in DATE_COLUMNS.items())

_NON_NULL_COUNTS = union(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_no, count("{column}") AS n_filled,
           count(*) > 0 AND count("{column}") = 0 AS dropped
    FROM {table}"""
    for table, columns in STAGED_COLUMNS.items()
    for position, column in enumerate(columns)
)
DROP_EMPTY_COLUMNS = f"""
    SELECT table_name, column_name, n_filled, dropped,
           CASE WHEN NOT dropped THEN CAST(row_number() OVER kept AS INT) END AS new_column_no
    FROM ({_NON_NULL_COUNTS}) WINDOW kept AS (PARTITION BY table_name, dropped ORDER BY column_no)"""

CAST_LOSSES = union(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_value, count(*) AS n_rows
    FROM {table} WHERE {_CAST_FAILED[table]} GROUP BY {column}"""
    for table, column in _CAST_COLUMNS.items()
)


def _parse_date_sql(pattern: str, date_format: str) -> str:
    parsed = f"CAST(try_strptime(text, '{date_format}') AS DATE)"
    return f"CASE WHEN regexp_full_match(text, '{pattern}') AND year({parsed}) > 0 THEN {parsed} END"


_DATE_TEXTS = union(
    f"SELECT '{table}' AS table_name, {column} AS raw_value FROM {table}"
    for table, column in DATE_COLUMNS.items()
)

DATE_FORMAT_RECOVERY = f"""
    WITH texts AS (
        SELECT table_name, raw_value, trim(raw_value, ' ') AS text, count(*) AS n_rows
        FROM ({_DATE_TEXTS})
        WHERE raw_value IS NOT NULL GROUP BY ALL),
    tried AS (
        SELECT *, [{day("text")},
                   {_parse_date_sql("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y")},
                   {_parse_date_sql("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y")},
                   {_parse_date_sql("[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}", "%d.%m.%Y")},
                   {_parse_date_sql("[0-9]{8}", "%Y%m%d")}] AS found
        FROM texts),
    chosen AS (SELECT *, list_position(list_transform(found, lambda d: d IS NOT NULL), true) AS choice FROM tried)
    SELECT table_name, raw_value, ['yyyy-M-d', 'M/d/yyyy', 'd/M/yyyy', 'd.M.yyyy', 'yyyyMMdd'][choice] AS layout,
           found[choice] AS parsed_date, coalesce(found[2] <> found[3], false) AS ambiguous, n_rows
    FROM chosen"""
