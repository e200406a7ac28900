"""DuckDB SQL equivalents of the jobs in ``keys``."""

from shelfload.queries.shared_sql import (
    PRIMARY_KEYS,
    LENGTH_LIMITS,
    FOREIGN_KEYS,
    STAGED_COLUMNS,
    is_in,
    names,
    valid_rows,
    too_long,
    union,
)

KEY_UNIQUENESS = union(f"""
    SELECT '{table}' AS table_name, '{key}' AS key_column, count(DISTINCT {key}) AS n_unique, count(*) AS n_rows,
           n_unique = n_rows AS is_unique
    FROM {table}""" for table, key in PRIMARY_KEYS.items())

KEY_COVERAGE = union(f"""
    SELECT '{child}' AS child_table, '{column}' AS child_column, found AS "matched", count(*) AS n_rows
    FROM (SELECT EXISTS (FROM {parent} p WHERE p.{PRIMARY_KEYS[parent]} IS NOT DISTINCT FROM c.{column}) AS found
          FROM {child} c)
    GROUP BY found""" for child, column, parent in FOREIGN_KEYS)

ORPHAN_RETURNS = """
    SELECT * FROM return_status r
    WHERE NOT EXISTS (FROM issued_status l WHERE l.issued_id IS NOT DISTINCT FROM r.issued_id)"""

ORPHAN_RETURN_KEYS = f"SELECT issued_id FROM ({ORPHAN_RETURNS})"

PK_VIOLATIONS = union(
    f"""
    SELECT '{table}' AS table_name, {key} AS key_value,
           CASE WHEN {key} IS NULL THEN 'null' ELSE 'duplicate' END AS reason, count(*) AS n_rows
    FROM {table} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""
    for table, key in PRIMARY_KEYS.items()
)

FK_VIOLATIONS = union(
    f"""
    SELECT '{child}' AS child_table, '{column}' AS child_column, {column} AS key_value,
           '{parent}' AS parent_table, count(*) AS n_rows
    FROM {child} WHERE {column} IS NOT NULL AND NOT {is_in(column, parent, PRIMARY_KEYS[parent])} GROUP BY {column}"""
    for child, column, parent in FOREIGN_KEYS
)

LENGTH_VIOLATIONS = union(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {limit} AS max_allowed,
           count(*) FILTER (n > {limit}) AS n_too_long, CAST(coalesce(max(n), 0) AS INT) AS max_len
    FROM (SELECT length(rtrim("{column}", ' ')) AS n FROM {table})"""
    for table, limits in LENGTH_LIMITS.items()
    for column, limit in limits.items()
)

FK_FANOUT = union(f"""
    SELECT '{child}' AS child_table, '{column}' AS child_column, n_children, count(*) AS n_parents,
           min(id) AS first_parent
    FROM (SELECT id, count(c.{column}) AS n_children
          FROM (SELECT DISTINCT {PRIMARY_KEYS[parent]} AS id FROM {parent}) LEFT JOIN {child} c ON c.{column} = id
          WHERE id IS NOT NULL GROUP BY id)
    GROUP BY n_children""" for child, column, parent in FOREIGN_KEYS)

KEY_CONFLICTS = union(
    f"""
    SELECT '{table}' AS table_name, id AS key_value, '{column}' AS column_name, count(*) AS n_values,
           min(text) AS min_value, max(text) AS max_value
    FROM (SELECT DISTINCT {key} AS id, "{column}" AS text FROM {table})
    WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""
    for table, (key, *non_key_columns) in STAGED_COLUMNS.items()
    for column in non_key_columns
)

LOOSE_KEY_COLLISIONS = union(
    f"""
    SELECT '{table}' AS table_name, lower(rtrim({key}, ' ')) AS loose_key, count(DISTINCT {key}) AS n_spellings,
           count(*) AS n_rows, min({key}) AS first_spelling
    FROM {table} GROUP BY loose_key HAVING n_spellings > 1"""
    for table, key in PRIMARY_KEYS.items()
)


def _root_cause_cte(table: str) -> str:
    key = PRIMARY_KEYS[table]
    foreign_keys = [
        (column, parent) for child, column, parent in FOREIGN_KEYS if child == table
    ]
    parent_causes = [
        f"""{parent}.cause, CASE WHEN {parent}.id IS NULL AND ({column} IS NOT NULL OR {table == "return_status"})
                                 THEN ['{parent}', {column}, 'missing'] END"""
        for column, parent in foreign_keys
    ]
    return f"""
    traced_{table} AS (
        SELECT {key} AS id, own IS NULL AS sound, coalesce({", ".join(["own", *parent_causes])}) AS cause
        FROM (SELECT DISTINCT ON ({key}) *,
                     CASE WHEN count(*) OVER (PARTITION BY {key}) > 1 THEN ['{table}', {key}, 'key_conflict']
                          WHEN {too_long(table)} THEN ['{table}', {key}, 'too_long'] END AS own
              FROM (SELECT DISTINCT * FROM {table}) WHERE {key} IS NOT NULL)
        {" ".join(f"LEFT JOIN traced_{parent} {parent} ON {parent}.id = {column}" for column, parent in foreign_keys)})"""


BLOCKING_KEYS = f"""
    WITH {", ".join(map(_root_cause_cte, PRIMARY_KEYS))}
    SELECT cause[1] AS table_name, cause[2] AS key_value, cause[3] AS fault, blocked_table, count(*) AS n_blocked
    FROM ({union(f"SELECT *, '{table}' AS blocked_table FROM traced_{table}" for table in PRIMARY_KEYS)})
    WHERE sound AND cause IS NOT NULL GROUP BY ALL"""

_LOAN_COLUMNS = STAGED_COLUMNS["issued_status"]

DEDUPE_LOANS = f"""
    SELECT {names(_LOAN_COLUMNS)}, CAST(sum(n) OVER loan AS BIGINT) AS n_rows, count(*) OVER loan AS n_versions
    FROM (SELECT *, count(*) AS n FROM issued_status WHERE issued_id IS NOT NULL GROUP BY ALL)
    WINDOW loan AS (PARTITION BY issued_id)
    QUALIFY row_number() OVER (
        PARTITION BY issued_id
        ORDER BY list_count([{names(_LOAN_COLUMNS)}]) DESC, {", ".join(f"{column} NULLS LAST" for column in _LOAN_COLUMNS)}
    ) = 1"""


def _primary_key_check(table: str, *key: str) -> str:
    has_null = " OR ".join(f"{column} IS NULL" for column in key)
    return f"""
    SELECT '{table}' AS table_name, 'primary' AS kind, '{",".join(key)}' AS key_columns, count(*) AS n_rows,
           count(*) FILTER (broken) AS n_violations
    FROM (SELECT {has_null} OR count(*) OVER (PARTITION BY {names(key)}) > 1 AS broken FROM {table})"""


def _foreign_key_check(table: str, column: str, parent: str, parent_key: str) -> str:
    return f"""
    SELECT '{table}', 'foreign', '{column}', count(*), count({column}) FILTER (NOT found)
    FROM (SELECT {column}, {is_in(column, parent, parent_key)} AS found FROM {table})"""


VALIDATE_ORDER_TABLES = union(
    [
        _primary_key_check("customer", "c_custkey"),
        _primary_key_check("supplier", "s_suppkey"),
        _primary_key_check("part", "p_partkey"),
        _primary_key_check("orders", "o_orderkey"),
        _primary_key_check("lineitem", "l_orderkey", "l_linenumber"),
        _foreign_key_check("orders", "o_custkey", "customer", "c_custkey"),
        _foreign_key_check("lineitem", "l_orderkey", "orders", "o_orderkey"),
        _foreign_key_check("lineitem", "l_partkey", "part", "p_partkey"),
        _foreign_key_check("lineitem", "l_suppkey", "supplier", "s_suppkey"),
    ]
)

_FK_EDGES = union(
    f"SELECT '{child}', {PRIMARY_KEYS[child]}, '{parent}', {column} FROM {valid_rows(child)} WHERE {column} IS NOT NULL"
    for child, column, parent in FOREIGN_KEYS
)
_FAULTS = union(
    f"""
    SELECT '{table}', {key}, CASE WHEN count(*) > 1 THEN 'key_conflict' WHEN bool_or({too_long(table)}) THEN 'too_long'
                                  ELSE 'none' END
    FROM (SELECT DISTINCT * FROM {table}) GROUP BY {key}"""
    for table, key in PRIMARY_KEYS.items()
)
REPAIR_PRIORITIES = f"""
    WITH RECURSIVE links(child, child_key, table_name, key_value) AS (FROM ({_FK_EDGES})),
    faults(table_name, key_value, found) AS (FROM ({_FAULTS})),
    reached AS (
        FROM links
        UNION SELECT r.child, r.child_key, l.table_name, l.key_value
        FROM reached r JOIN links l ON l.child = r.table_name AND l.child_key = r.key_value),
    blocked AS (
        SELECT *, coalesce(found, 'missing') AS fault, count(*) OVER (PARTITION BY child, child_key) = 1 AS alone
        FROM reached LEFT JOIN faults USING (table_name, key_value) WHERE found IS DISTINCT FROM 'none'),
    totals AS (
        SELECT table_name, key_value, fault, count(*) AS n_blocked,
               count(*) FILTER (alone AND child = 'employees') AS n_employees,
               count(*) FILTER (alone AND child = 'issued_status') AS n_loans,
               count(*) FILTER (alone AND child = 'return_status') AS n_returns, count(*) FILTER (alone) AS n_released
        FROM blocked GROUP BY ALL)
    SELECT *, row_number() OVER (ORDER BY n_released DESC, n_blocked DESC, table_name, key_value) AS rank_no
    FROM totals"""
