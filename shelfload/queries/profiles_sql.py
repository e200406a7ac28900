"""DuckDB reference SQL for the queries in ``profiles``."""

from itertools import combinations_with_replacement, permutations

from shelfload.queries.shared_sql import (
    CELLS,
    PRIMARY_KEYS,
    FOREIGN_KEYS,
    STAGED_COLUMNS,
    amount,
    day,
    shape,
    total,
    union,
)

TABLE_PROFILE = union(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, count(*) - count(text) AS n_null,
           count(*) FILTER (trim(text, ' ') = '') AS n_blank, count(DISTINCT text) AS n_distinct,
           CAST(coalesce(max(length(text)), 0) AS INT) AS max_len, min(text) AS min_value, max(text) AS max_value
    FROM (SELECT "{column}" AS text FROM {table})"""
    for table, columns in STAGED_COLUMNS.items()
    for column in columns
)

ROW_COUNTS = union(
    f"SELECT '{table}' AS table_name, count(*) AS n_rows FROM {table}"
    for table in PRIMARY_KEYS
)

NULL_COUNTS = f"SELECT table_name, column_name, n_rows, n_null FROM ({TABLE_PROFILE})"

STAGED_WIDTHS = f"""
    SELECT table_name, column_name, max_len,
           list_min(list_filter([50, 100, 255, 500, 1000, 2000, 4000], lambda w: w >= max_len * 13 // 10)) AS width
    FROM ({TABLE_PROFILE})"""

FREQUENT_VALUES = f"""
    SELECT table_name, column_name, CAST(row_number() OVER commonest AS INT) AS rank_no, cell_text, n_rows
    FROM (SELECT *, count(*) AS n_rows FROM ({CELLS}) WHERE cell_text IS NOT NULL GROUP BY ALL)
    WINDOW commonest AS (PARTITION BY table_name, column_name ORDER BY n_rows DESC, cell_text)
    QUALIFY rank_no <= 10"""

VALUE_PATTERNS = f"""
    SELECT table_name, column_name, {shape("cell_text")} AS shape, count(*) AS n_rows, min(cell_text) AS example
    FROM ({CELLS}) WHERE cell_text IS NOT NULL GROUP BY ALL"""

HIDDEN_CHARACTERS = rf"""
    WITH found AS (SELECT *, unnest(list_distinct(string_split(cell_text, ''))) AS c FROM ({CELLS}))
    SELECT table_name, column_name, printf('U+%04X', unicode(c)) AS code_point,
           CASE WHEN c ~ '\p{{Cc}}' THEN 'control' WHEN c ~ '\p{{Cf}}' THEN 'format'
                WHEN c ~ '\pZ' THEN 'space' WHEN c ~ '\pM' THEN 'combining' END AS kind,
           count(*) AS n_rows, min(cell_text) AS example
    FROM found WHERE c <> ' ' AND kind IS NOT NULL GROUP BY ALL"""

TYPE_DISCOVERY = union(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
           CASE WHEN n_values = 0 THEN 'string' WHEN n_dates * 10 >= n_values * 9 THEN 'date'
                WHEN n_amounts * 10 >= n_values * 9 THEN 'decimal(10,2)' ELSE 'string' END AS data_type, n_values,
           n_values - CASE data_type WHEN 'string' THEN n_values WHEN 'date' THEN n_dates ELSE n_amounts END AS n_lost
    FROM (SELECT count(*) AS n_values, count({day("text")}) AS n_dates, count({amount("text")}) AS n_amounts
          FROM (SELECT "{column}" AS text FROM {table}) WHERE trim(text, ' ') <> '')"""
    for table, columns in STAGED_COLUMNS.items()
    for column in columns
)

_UNIQUE_COUNTS = union(
    f"""
    SELECT '{table}' AS table_name, '{col_a}' AS column_a, nullif('{col_b}', '{col_a}') AS column_b, count(*) AS n_rows,
           count(DISTINCT ["{col_a}", "{col_b}"]) FILTER ("{col_a}" IS NOT NULL AND "{col_b}" IS NOT NULL) AS n_unique
    FROM distinct_{table}"""
    for table, columns in STAGED_COLUMNS.items()
    for col_a, col_b in combinations_with_replacement(columns, 2)
)
KEY_DISCOVERY = f"""
    WITH {", ".join(f"distinct_{table} AS (SELECT DISTINCT * FROM {table})" for table in PRIMARY_KEYS)}
    SELECT *, CASE WHEN n_unique = n_rows THEN 'key'
                   WHEN n_unique * 100 >= n_rows * 99 THEN 'near_key' ELSE 'none' END AS verdict
    FROM ({_UNIQUE_COUNTS})"""

FK_DISCOVERY = f"""
    WITH cells AS (SELECT *, count(cell_text) OVER (PARTITION BY table_name, column_name) AS n_filled FROM ({CELLS})),
    parents(parent_table, parent_column, cell_text) AS (
        {union(f"SELECT DISTINCT '{table}', '{key}', {key} FROM {table}" for table, key in PRIMARY_KEYS.items())})
    SELECT table_name AS child_table, column_name AS child_column, parent_table, n_filled, count(*) AS n_matched,
           list_contains({list(map(list, FOREIGN_KEYS))}, [table_name, column_name, parent_table]) AS declared
    FROM cells JOIN parents USING (cell_text)
    WHERE table_name <> parent_table OR column_name <> parent_column
    GROUP BY table_name, column_name, parent_table, n_filled HAVING count(*) * 10 >= n_filled * 9"""

DEPENDENCY_DISCOVERY = union(
    f"""
    SELECT '{table}' AS table_name, '{determinant}' AS determinant, '{dependent}' AS dependent, {total("n")} AS n_rows,
           {total("n - commonest")} AS n_violations
    FROM (SELECT sum(n) AS n, max(n) AS commonest
          FROM (SELECT "{determinant}" AS a, "{dependent}" AS b, count(*) AS n FROM {table} GROUP BY ALL)
          WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY a)"""
    for table, columns in STAGED_COLUMNS.items()
    for determinant, dependent in permutations(columns, 2)
)
