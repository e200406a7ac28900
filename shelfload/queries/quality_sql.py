"""DuckDB reference SQL for the queries in ``quality``."""

from shelfload.queries.shared_sql import (
    amount,
    day,
    normalize_text,
    is_in,
    label,
    total,
    deduplicated_rows,
)

ISBN_CHECK = """
    WITH stripped AS (
        SELECT isbn, nullif(regexp_extract(regexp_replace(isbn, '[- ]', '', 'g'), '^[0-9]{13}$'), '') AS digits,
               count(*) AS n_rows
        FROM books WHERE isbn IS NOT NULL GROUP BY isbn)
    SELECT isbn, digits,
           CASE WHEN digits IS NULL THEN 'bad_format'
                WHEN list_sum([CAST(digits[i] AS INT) * (3 - 2 * (i % 2)) FOR i IN range(1, 14)]) % 10 = 0 THEN 'valid'
                ELSE 'bad_check_digit' END AS verdict,
           n_rows
    FROM stripped"""

REPAIR_LOAN_ISBNS = f"""
    WITH strays AS (
        SELECT issued_book_isbn, regexp_replace(issued_book_isbn, '[^0-9]', '', 'g') AS digits, count(*) AS n_loans
        FROM issued_status WHERE issued_book_isbn IS NOT NULL AND NOT {is_in("issued_book_isbn", "books", "isbn")}
        GROUP BY issued_book_isbn),
    catalogue AS (SELECT DISTINCT isbn, regexp_replace(isbn, '[^0-9]', '', 'g') AS digits FROM books),
    compared AS (
        SELECT issued_book_isbn, isbn, hamming(rpad(s.digits, 13, ' '), rpad(c.digits, 13, ' ')) AS differences
        FROM strays s JOIN catalogue c ON length(s.digits) = length(c.digits) WHERE length(c.digits) = 13),
    best AS (
        SELECT issued_book_isbn, differences, count(*) AS n, min(isbn) AS isbn FROM compared WHERE differences <= 1
        GROUP BY 1, 2 QUALIFY differences = min(differences) OVER (PARTITION BY issued_book_isbn))
    SELECT issued_book_isbn,
           CASE differences WHEN 0 THEN 'same_digits' WHEN 1 THEN 'one_digit' ELSE 'none' END AS match_rule,
           coalesce(n, 0) AS n_candidates, CASE WHEN n = 1 THEN isbn END AS repaired_isbn, n_loans
    FROM strays LEFT JOIN best USING (issued_book_isbn)"""

TITLE_MISMATCHES = f"""
    WITH titles AS (
        SELECT isbn, min(book_title) AS catalogue_title, list(DISTINCT {normalize_text("book_title")}) AS known
        FROM books WHERE {normalize_text("book_title")} IS NOT NULL GROUP BY isbn)
    SELECT isbn, issued_book_name, catalogue_title, count(*) AS n_loans
    FROM issued_status JOIN titles ON isbn = issued_book_isbn
    WHERE NOT list_contains(known, {normalize_text("issued_book_name")}) GROUP BY ALL"""

DUPLICATE_TITLES = f"""
    SELECT {normalize_text("book_title")} AS title_key, {normalize_text("author")} AS author_key, count(DISTINCT isbn) AS n_isbns,
           min(isbn) AS first_isbn, count(DISTINCT publisher) AS n_publishers
    FROM books WHERE isbn IS NOT NULL AND title_key IS NOT NULL AND author_key IS NOT NULL
    GROUP BY ALL HAVING n_isbns > 1"""

PRICE_OUTLIERS = f"""
    WITH priced AS (SELECT isbn, category, {amount("rental_price")} AS price FROM {deduplicated_rows("books")}),
    sorted AS (SELECT category, list(price ORDER BY price) AS prices FROM priced WHERE price IS NOT NULL GROUP BY 1),
    quartiles AS (
        SELECT category, prices[(len(prices) + 3) // 4] AS q1, prices[(3 * len(prices) + 3) // 4] AS q3 FROM sorted)
    SELECT isbn, p.category, price AS rental_price, q1, q3
    FROM priced p JOIN quartiles q ON p.category IS NOT DISTINCT FROM q.category
    WHERE price < q1 - 3 * (q3 - q1) OR price > q3 + 3 * (q3 - q1)"""

LOAN_TIMELINE_VIOLATIONS = f"""
    WITH loans AS (
        SELECT l.issued_id, {day("issued_date")} AS issued_on, {day("reg_date")} AS joined_on,
               min({day("return_date")}) AS returned_on, count(return_id) AS n_returns
        FROM {deduplicated_rows("issued_status")} l
        LEFT JOIN {deduplicated_rows("members")} m ON member_id = issued_member_id
        LEFT JOIN {deduplicated_rows("return_status")} r ON r.issued_id = l.issued_id GROUP BY ALL)
    SELECT issued_id, 'before_registration' AS violation, joined_on - issued_on AS extent
    FROM loans WHERE issued_on < joined_on
    UNION ALL SELECT issued_id, 'returned_before_issue', issued_on - returned_on
    FROM loans WHERE returned_on < issued_on
    UNION ALL SELECT issued_id, 'several_returns', n_returns FROM loans WHERE n_returns > 1"""

AVAILABILITY_MISMATCHES = f"""
    WITH lent AS (SELECT * FROM {deduplicated_rows("issued_status")} WHERE NOT {is_in("issued_id", "return_status", "issued_id")})
    SELECT isbn, status, CASE WHEN count(issued_id) > 0 THEN 'no' ELSE 'yes' END AS expected_status,
           count(issued_id) AS n_open
    FROM {deduplicated_rows("books")} LEFT JOIN lent ON isbn = issued_book_isbn
    GROUP BY isbn, status HAVING {label("status")} IS DISTINCT FROM expected_status"""

_LOAN_NUMBERS_TEMPLATE = "SELECT TRY_CAST(issued_id[2:] AS BIGINT) AS n FROM {} WHERE regexp_full_match(issued_id, 'L[0-9]{{9}}')"

LOAN_ID_GAPS = f"""
    WITH gaps AS (
        SELECT n + 1 AS gap_start, lead(n) OVER (ORDER BY n) - 1 AS gap_end FROM ({_LOAN_NUMBERS_TEMPLATE.format("issued_status")})
        QUALIFY gap_end >= gap_start)
    SELECT gap_start, gap_end, gap_end - gap_start + 1 AS n_missing, count(n) AS n_returns
    FROM gaps LEFT JOIN ({_LOAN_NUMBERS_TEMPLATE.format("return_status")}) ON n BETWEEN gap_start AND gap_end GROUP BY ALL"""

DAILY_VOLUME_ALERTS = f"""
    WITH counts AS (SELECT {day("issued_date")} AS issued_on, count(*) AS n FROM issued_status GROUP BY 1),
    calendar AS (SELECT DISTINCT issued_on + CAST(unnest(range(29)) AS INT) AS issue_day FROM counts),
    compared AS (
        SELECT issue_day, {total("CASE WHEN issued_on = issue_day THEN n END")} AS n_loans,
               {total("CASE WHEN issued_on < issue_day THEN n END")} AS n_prior
        FROM calendar JOIN counts ON issued_on BETWEEN issue_day - 28 AND issue_day
        WHERE issue_day <= DATE '2024-12-31' GROUP BY issue_day HAVING count(*) FILTER (issued_on < issue_day) >= 21)
    SELECT *, CASE WHEN n_loans * 84 < n_prior THEN 'low' WHEN n_loans * 14 > n_prior THEN 'high' END AS alert
    FROM compared WHERE alert IS NOT NULL"""

# DuckDB's edit distance counts bytes, so each pair of names is first re-encoded to one byte per code point.
NEAR_DUPLICATE_MEMBERS = f"""
    WITH people AS (
        SELECT member_id, string_split({normalize_text("member_name")}, '') AS name, {normalize_text("member_address")} AS address
        FROM {deduplicated_rows("members")}),
    pairs AS (
        SELECT a.member_id AS member_a, b.member_id AS member_b, a.name AS name_a, b.name AS name_b,
               list_distinct(a.name || b.name) AS alphabet
        FROM people a JOIN people b ON a.address = b.address AND a.member_id < b.member_id
        WHERE abs(len(a.name) - len(b.name)) <= 2)
    SELECT member_a, member_b,
           CAST(levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN name_a], ''),
                            array_to_string([chr(list_position(alphabet, c)) FOR c IN name_b], '')) AS INT) AS distance
    FROM pairs WHERE distance <= 2"""

DUPLICATE_MEMBER_CLUSTERS = f"""
    WITH RECURSIVE people AS (
        SELECT member_id, {normalize_text("member_name")} AS name, {normalize_text("member_address")} AS address,
               {day("reg_date")} AS joined_on
        FROM {deduplicated_rows("members")}),
    links(a, b) AS (
        SELECT a.member_id, b.member_id FROM people a JOIN people b USING (name, address)
        UNION SELECT a.member_id, b.member_id FROM people a JOIN people b USING (name, joined_on)
        UNION SELECT a.member_id, b.member_id FROM people a JOIN people b USING (address, joined_on)),
    reach(member_id, other) AS (
        SELECT member_id, member_id FROM people UNION SELECT member_id, b FROM reach JOIN links ON a = other)
    SELECT member_id, min(other) AS survivor_id, count(*) AS cluster_size FROM reach GROUP BY member_id"""

MANAGER_CHAINS = f"""
    WITH RECURSIVE staff AS {deduplicated_rows("employees")},
    bosses AS (
        SELECT e.emp_id, m.emp_id AS boss FROM staff e LEFT JOIN {deduplicated_rows("branch")} b ON b.branch_id = e.branch_id
        LEFT JOIN staff m ON m.emp_id = b.manager_id),
    chains(emp_id, outcome, last_emp_id, n_steps) AS (
        SELECT emp_id, CASE WHEN boss IS NULL THEN 'dead_end' ELSE 'top' END, emp_id, 0
        FROM bosses WHERE boss IS NULL OR boss = emp_id
        UNION ALL
        SELECT b.emp_id, outcome, last_emp_id, n_steps + 1
        FROM chains c JOIN bosses b ON b.boss = c.emp_id AND b.boss <> b.emp_id)
    SELECT emp_id, coalesce(outcome, 'circle') AS outcome, last_emp_id, n_steps
    FROM staff LEFT JOIN chains USING (emp_id)"""
