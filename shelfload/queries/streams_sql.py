"""DuckDB reference SQL for the final results of the queries in ``streams``."""

from shelfload.queries.maintenance_sql import LATEST_BOOK_UPDATES
from shelfload.queries.shared_sql import PARSED_CSV, amount, day, is_in, total

STREAM_STAGE_CSV = f"""
    WITH {PARSED_CSV}
    SELECT file_path, count(*) FILTER (well_formed) AS n_staged, count(*) FILTER (malformed) AS n_rejected,
           count(*) FILTER (record_text = '') AS n_blank, n_rejected > 50 AS over_budget
    FROM records GROUP BY file_path"""

STREAM_LOAD_LOANS = f"""
    SELECT * REPLACE ({day("issued_date")} AS issued_date)
    FROM (SELECT DISTINCT * FROM issued_status WHERE issued_id IS NOT NULL)"""

STREAM_MATCH_RETURNS = f"""
    SELECT return_id, issued_id, {day("return_date")} AS return_date,
           CASE WHEN {is_in("issued_id", "issued_status", "issued_id")} THEN 'loaded' ELSE 'waiting' END AS status
    FROM return_status"""

STREAM_BOOKS_UPSERT = f"SELECT * REPLACE ({amount('rental_price')} AS rental_price) FROM ({LATEST_BOOK_UPDATES})"

STREAM_QUALITY_MONITOR = f"""
    WITH flagged AS (
        SELECT *, {is_in("issued_member_id", "members", "member_id")} AS has_member,
               {is_in("issued_book_isbn", "books", "isbn")} AS has_book,
               {is_in("issued_emp_id", "employees", "emp_id")} AS has_employee
        FROM issued_status)
    SELECT {day("issued_date")} AS issue_day, count(*) AS n_rows, count(*) - count(issued_id) AS n_null_key,
           count(issued_member_id) FILTER (NOT has_member) AS n_unknown_member,
           count(issued_book_isbn) FILTER (NOT has_book) AS n_unknown_book,
           count(issued_emp_id) FILTER (NOT has_employee) AS n_unknown_employee
    FROM flagged GROUP BY 1"""

STREAM_DUPLICATE_KEYS = f"""
    SELECT return_id, {total("n")} AS n_rows, count(*) AS n_versions,
           CASE WHEN count(*) = 1 THEN 'resend' ELSE 'conflict' END AS kind
    FROM (SELECT *, count(*) AS n FROM return_status WHERE return_id IS NOT NULL GROUP BY ALL)
    GROUP BY return_id HAVING n_rows > 1"""
