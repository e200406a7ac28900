"""DuckDB reference queries for the jobs in ``csv_files``."""

from shelfload.queries.shared_sql import (
    AMOUNT_COLUMNS,
    DATE_COLUMNS,
    FINAL_COLUMNS,
    LENGTH_LIMITS,
    PARSED_CSV,
    amount,
    day,
    flag_violations,
    safe_name,
    total,
    union,
)

_FILE_STEM = r"regexp_extract(file_path, '([^/]*)\.csv$', 1)"
_NULL_TOKENS = (
    "'NULL', 'null', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'None', '<NA>', '#N/A'"
)
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _is_directly_in(folder_pattern: str) -> str:
    return rf"regexp_full_match(file_path, '({folder_pattern})/[^/]*\.csv')"


def _padded_width(length: str) -> str:
    return f"list_min(list_filter([50, 100, 255, 500, 1000, 2000, 4000], lambda w: w >= {length} * 13 // 10))"


def _field_by_name(file_path: str, name: str) -> str:
    predicate = f"file_path = '{file_path}' AND {safe_name('raw_name')} = '{name}'"
    return f"fields[(SELECT min(column_no) FROM positions WHERE {predicate})]"


_PROFILED_CSV = f"""{PARSED_CSV},
    cells AS (
        SELECT p.*, record_id, CASE WHEN fields[column_no] NOT IN ({_NULL_TOKENS}) THEN fields[column_no] END AS text
        FROM positions p LEFT JOIN (SELECT * FROM records WHERE well_formed) r USING (file_path)),
    profile AS (
        SELECT file_path, column_no, raw_name,
               CASE WHEN count(text) = 0 THEN 'string'
                    WHEN count(text) = count(TRY_CAST(text AS BIGINT))
                         AND bool_and(regexp_full_match(text, '[+-]?[0-9]+')) THEN 'bigint'
                    WHEN bool_and(regexp_full_match(text, '{_NUMBER_PATTERN}')) THEN 'double'
                    WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
                    ELSE 'string' END AS data_type,
               count(record_id) AS n_rows, count(text) AS n_filled, count(DISTINCT text) AS n_distinct,
               count(text) - count({day("text")}) AS n_not_dates,
               min(TRY_CAST(text AS DOUBLE)) AS least_number, max(TRY_CAST(text AS DOUBLE)) AS greatest_number
        FROM cells GROUP BY file_path, column_no, raw_name)"""

CSV_TYPE_INFERENCE = f"""
    WITH {_PROFILED_CSV}
    SELECT file_path, column_no, data_type, n_rows - n_filled AS n_null, n_filled,
           CASE WHEN data_type IN ('bigint', 'double') THEN least_number END AS min_number,
           CASE WHEN data_type IN ('bigint', 'double') THEN greatest_number END AS max_number
    FROM profile"""

CLEAN_FOLDER = f"""
    WITH {_PROFILED_CSV},
    exported AS (
        SELECT *, coalesce(raw_name IN ('issued_date', 'reg_date', 'return_date'), false) AS is_date
        FROM profile WHERE {_is_directly_in("export")})
    SELECT {_FILE_STEM} AS table_name, column_no, raw_name AS column_name,
           CASE WHEN is_date THEN 'date' WHEN raw_name = 'contact_no' THEN 'string' ELSE data_type END AS data_type,
           n_rows - n_filled AS n_null, n_rows, CASE WHEN column_no = 1 THEN n_distinct END AS n_unique,
           CASE WHEN NOT bool_or(is_date AND n_not_dates > 0) OVER () THEN n_rows END AS n_reread
    FROM exported"""

STAGE_FOLDER = f"""
    WITH {PARSED_CSV},
    files AS (
        SELECT file_path, {safe_name(_FILE_STEM)} AS table_name, CAST(coalesce(len(header), 0) AS INT) AS n_columns,
               (SELECT count(*) FROM records r WHERE r.file_path = f.file_path AND well_formed) AS n_well_formed,
               (SELECT count(*) FROM records r WHERE r.file_path = f.file_path AND malformed) AS n_rejected
        FROM csv_files f LEFT JOIN headers USING (file_path) WHERE {_is_directly_in("inbox")}),
    decided AS (
        SELECT *, CASE WHEN n_columns = 0 THEN 'skipped'
                       WHEN n_rejected > 50 THEN 'failed'
                       WHEN count(*) FILTER (n_columns > 0) OVER (PARTITION BY table_name) > 1 THEN 'failed'
                       ELSE 'loaded' END AS status
        FROM files)
    SELECT file_path, table_name, status, n_columns,
           CASE WHEN status = 'loaded' THEN n_well_formed ELSE 0 END AS n_rows, n_rejected
    FROM decided"""


def _export_table_cte(table: str) -> str:
    path = f"export/{table}.csv"
    columns = FINAL_COLUMNS[table]
    field_exprs = ", ".join(
        f'{_field_by_name(path, name)} AS "{name}"' for name in columns
    )
    value_exprs = ", ".join(
        f'CASE WHEN "{name}" NOT IN ({_NULL_TOKENS}) THEN "{name}" END AS "{name}"'
        for name in columns
    )
    subquery = (
        f"SELECT {field_exprs} FROM records WHERE file_path = '{path}' AND well_formed"
    )
    return f"file_{table} AS (SELECT {value_exprs} FROM ({subquery}))"


def _export_totals_sql(table: str) -> str:
    path = f"export/{table}.csv"
    text_cols = [f'"{name}"' for name in LENGTH_LIMITS[table]]
    amount_expr = (
        amount(AMOUNT_COLUMNS[table])
        if table in AMOUNT_COLUMNS
        else "CAST(NULL AS DECIMAL(10,2))"
    )
    date_text = DATE_COLUMNS.get(table, "CAST(NULL AS VARCHAR)")
    non_null_count_expr = " + ".join(
        f"count({expr})" for expr in [*text_cols, amount_expr, day(date_text)]
    )
    return f"""
        SELECT '{table}' AS table_name, (SELECT count(*) FROM file_{table}) AS n_read, count(*) AS n_final,
               count(*) * {len(FINAL_COLUMNS[table])} - ({non_null_count_expr}) AS n_null,
               {" + ".join(total(f"length({col})") for col in text_cols)} AS n_chars,
               CAST(sum({amount_expr}) AS DECIMAL(20,2)) AS amount_sum, max({day(date_text)}) AS last_date,
               count(*) FILTER (bad_key OR too_long OR orphan) = 0
               AND (SELECT count({date_text}) = count({day(date_text)}) FROM file_{table})
               AND (SELECT count(*) <= 50 FROM records WHERE file_path = '{path}' AND malformed)
               AND (SELECT coalesce(list_has_all(list({safe_name("raw_name")}), {FINAL_COLUMNS[table]}), false)
                    FROM positions WHERE file_path = '{path}') AS sound
        FROM {flag_violations(table, "file_")}"""


FOLDER_TO_FINAL = f"""
    WITH {PARSED_CSV}, {", ".join(map(_export_table_cte, FINAL_COLUMNS))}
    SELECT * EXCLUDE (sound), bool_and(sound) OVER () AS published
    FROM ({union(map(_export_totals_sql, FINAL_COLUMNS))})"""

CSV_TEXT_SCAN = f"""
    WITH {PARSED_CSV}
    SELECT fields[1] AS member_id, fields[2] AS member_name, fields[3] AS member_address, fields[4] AS reg_date,
           fields[5] AS note, fields[6] AS note_1, fields[7] AS note_2
    FROM records WHERE file_path = 'inbox/members.csv' AND well_formed"""

_LOAN_FILE = "inbox/Issued Status.csv"

CONFORM_LOAN_FILE = f"""
    WITH {PARSED_CSV},
    loans AS (
        SELECT {", ".join(f"{_field_by_name(_LOAN_FILE, name)} AS {name}" for name in FINAL_COLUMNS["issued_status"])}
        FROM records WHERE file_path = '{_LOAN_FILE}' AND well_formed)
    SELECT * REPLACE ({day("issued_date")} AS issued_date) FROM loans
    WHERE (SELECT list_has_all(list({safe_name("raw_name")}), {FINAL_COLUMNS["issued_status"]})
           FROM positions WHERE file_path = '{_LOAN_FILE}')"""

CSV_SINK_ROUNDTRIP = """
    SELECT nullif(member_id, '') AS member_id, nullif(member_name, '') AS member_name,
           nullif(member_address, '') AS member_address, nullif(reg_date, '') AS reg_date
    FROM members"""

CSV_REJECT_QUARANTINE = f"""
    WITH {PARSED_CSV}
    SELECT file_path, record_text, CAST(n_columns AS INT) AS expected_fields,
           CASE WHEN fields IS NULL THEN 'bad_quoting'
                WHEN len(fields) < n_columns THEN 'too_few' ELSE 'too_many' END AS reason,
           count(*) OVER (PARTITION BY file_path) > 50 AS over_budget
    FROM records WHERE malformed"""

CSV_HEADER_NAMES = f"""
    WITH RECURSIVE {PARSED_CSV},
    wanted AS (SELECT *, {safe_name("raw_name")} AS name FROM positions),
    given(file_path, column_no, taken) AS (
        SELECT file_path, 0, CAST([] AS VARCHAR[]) FROM headers
        UNION ALL
        SELECT w.file_path, w.column_no, list_append(taken, list_filter(
            list_prepend(name, list_transform(range(1, w.column_no), lambda n: name || '_' || n)),
            lambda choice: NOT list_contains(taken, choice))[1])
        FROM given g JOIN wanted w ON w.file_path = g.file_path AND w.column_no = g.column_no + 1)
    SELECT file_path, column_no, raw_name, taken[-1] AS column_name
    FROM wanted JOIN given USING (file_path, column_no)"""

SCHEMA_DRIFT = f"""
    WITH {PARSED_CSV},
    tables(table_name, declared) AS (VALUES {", ".join(map(str, FINAL_COLUMNS.items()))}),
    files AS (
        SELECT file_path, declared FROM headers JOIN tables ON table_name = {safe_name(_FILE_STEM)}
        WHERE {_is_directly_in("export|inbox")}),
    delivered AS (
        SELECT file_path, {safe_name("raw_name")} AS column_name, min(column_no) AS file_no, count(*) AS n
        FROM positions JOIN files USING (file_path) GROUP BY ALL),
    expected AS (
        SELECT file_path, unnest(declared) AS column_name, CAST(generate_subscripts(declared, 1) AS INT) AS declared_no
        FROM files)
    SELECT file_path, column_name, file_no, declared_no, CAST(coalesce(n, 0) AS INT) AS n_occurrences,
           CASE WHEN file_no IS NULL THEN 'missing' WHEN declared_no IS NULL THEN 'extra'
                WHEN file_no <> declared_no THEN 'moved' ELSE 'same' END AS status
    FROM delivered FULL JOIN expected USING (file_path, column_name)"""

COLUMN_WIDTHS = f"""
    WITH {PARSED_CSV},
    lengths AS (
        SELECT file_path, column_no, CAST(coalesce(max(length(fields[column_no])), 0) AS INT) AS max_len
        FROM positions LEFT JOIN records USING (file_path) GROUP BY ALL)
    SELECT *, {_padded_width("max_len")} AS width FROM lengths"""

SAMPLED_WIDTHS = f"""
    WITH {PARSED_CSV},
    numbered AS (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY record_id) AS record_no FROM records),
    lengths AS (
        SELECT file_path, column_no, record_no, length(fields[column_no]) AS n
        FROM positions LEFT JOIN numbered USING (file_path)),
    sampled AS (
        SELECT file_path, column_no, CAST(coalesce(max(n) FILTER (record_no <= 50000), 0) AS INT) AS sample_max_len
        FROM lengths GROUP BY ALL),
    sized AS (SELECT *, {_padded_width("sample_max_len")} AS width FROM sampled)
    SELECT file_path, column_no, sample_max_len, width, count(*) FILTER (n > width) AS n_overflow
    FROM sized JOIN lengths USING (file_path, column_no) GROUP BY ALL"""

PREVIEW_FILES = f"""
    WITH {PARSED_CSV},
    numbered AS (
        SELECT file_path, fields, CAST(row_number() OVER (PARTITION BY file_path ORDER BY record_id) AS INT) AS row_no
        FROM records WHERE well_formed)
    SELECT file_path, row_no, column_no, fields[column_no] AS cell_text
    FROM numbered JOIN positions USING (file_path) WHERE row_no <= 5"""

# A CSV file cannot represent a record with an unquoted line feed. Unpacking preserves it but orders it last.
_HAS_BARE_LINE_FEED = (
    """contains(regexp_replace(record_text, '(^|,)"([^"]|"")*"', '', 'g'), chr(10))"""
)
INSPECT_FOLDER = f"""
    WITH {PARSED_CSV},
    measured AS (
        SELECT file_path, column_no, count(*) FILTER (well_formed) AS n_rows,
               count(*) FILTER (malformed) AS n_malformed,
               list(fields[column_no] ORDER BY {_HAS_BARE_LINE_FEED}, record_id) FILTER (well_formed) AS texts,
               CAST(coalesce(max(length(fields[column_no])), 0) AS INT) AS max_len
        FROM positions LEFT JOIN records USING (file_path) WHERE {_is_directly_in("inbox")} GROUP BY ALL)
    SELECT file_path, column_no, n_rows, n_malformed, {", ".join(f"texts[{i}] AS value_{i}" for i in range(1, 6))},
           max_len, {_padded_width("max_len")} AS width
    FROM measured"""

INFERENCE_LOSSES = f"""
    WITH {_PROFILED_CSV},
    numbers AS (
        SELECT file_path, column_no, text, starts_with(text, '+') AS plus, regexp_matches(text, '^[+-]?0[0-9]') AS zero,
               regexp_matches(replace(text, '.', ''), '^[+-]?0*[1-9][0-9]{{14,}}[1-9]')
               AND NOT bool_and(regexp_full_match(text, '[+-]?[0-9]+') AND TRY_CAST(text AS BIGINT) NOTNULL) OVER own
               AS imprecise
        FROM cells WHERE text IS NOT NULL WINDOW own AS (PARTITION BY file_path, column_no)
        QUALIFY bool_and(regexp_full_match(text, '{_NUMBER_PATTERN}')) OVER own)
    SELECT file_path, column_no, count(*) AS n_values, count(*) FILTER (plus) AS n_plus,
           count(*) FILTER (zero) AS n_leading_zero, count(*) FILTER (imprecise) AS n_imprecise,
           min(text) FILTER (plus OR zero OR imprecise) AS example, example IS NOT NULL AS keep_text
    FROM numbers GROUP BY file_path, column_no"""
