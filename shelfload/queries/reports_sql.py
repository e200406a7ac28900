"""DuckDB reference SQL for the queries in ``reports``."""

from shelfload.queries.shared_sql import amount, day, is_in, label, deduplicated_rows

_DEDUPLICATED_CTES = f"""
    loans AS (SELECT * REPLACE ({day("issued_date")} AS issued_date) FROM {deduplicated_rows("issued_status")}),
    catalogue AS (SELECT * REPLACE ({amount("rental_price")} AS rental_price) FROM {deduplicated_rows("books")}),
    people AS {deduplicated_rows("members")},
    staff AS {deduplicated_rows("employees")}"""

LOAN_LEDGER = f"""
    WITH {_DEDUPLICATED_CTES},
    back AS (
        SELECT issued_id, count(*) AS n, min({day("return_date")}) AS returned_on
        FROM {deduplicated_rows("return_status")} GROUP BY issued_id)
    SELECT issued_id, issued_date, member_name, book_title, rental_price, emp_name, branch_id, branch_address,
           coalesce(n, 0) AS n_returns, returned_on AS return_date, CAST(returned_on - issued_date AS INT) AS days_out
    FROM loans LEFT JOIN back USING (issued_id)
    LEFT JOIN people ON member_id = issued_member_id
    LEFT JOIN catalogue ON isbn = issued_book_isbn
    LEFT JOIN staff ON emp_id = issued_emp_id
    LEFT JOIN {deduplicated_rows("branch")} USING (branch_id)"""

OVERDUE_LOANS = f"""
    WITH {_DEDUPLICATED_CTES},
    back AS (SELECT issued_id FROM return_status WHERE coalesce({day("return_date")} <= DATE '2024-12-31', true))
    SELECT issued_id, issued_member_id AS member_id, member_name, issued_date,
           CAST(DATE '2024-12-31' - issued_date - 30 AS INT) AS days_overdue
    FROM loans LEFT JOIN people ON people.member_id = issued_member_id
    WHERE days_overdue > 0 AND NOT {is_in("issued_id", "back", "issued_id")}"""

BRANCH_MONTHLY_REVENUE = f"""
    WITH {_DEDUPLICATED_CTES},
    facts AS (
        SELECT *, strftime(issued_date, '%Y-%m') AS issue_month
        FROM loans LEFT JOIN staff ON emp_id = issued_emp_id LEFT JOIN catalogue ON isbn = issued_book_isbn)
    SELECT CASE grouping(branch_id, issue_month) WHEN 0 THEN 'month' WHEN 1 THEN 'branch' ELSE 'total' END AS grain,
           branch_id, issue_month, count(*) AS n_loans, count(DISTINCT issued_member_id) AS n_members,
           CAST(coalesce(sum(rental_price), 0) AS DECIMAL(20,2)) AS revenue
    FROM facts GROUP BY ROLLUP (branch_id, issue_month)"""

TOP_BOOKS_PER_CATEGORY = f"""
    WITH {_DEDUPLICATED_CTES},
    borrowed AS (
        SELECT {label("category")} AS shelf, isbn, book_title, count(*) AS n_loans,
               count(DISTINCT issued_member_id) AS n_members
        FROM loans JOIN catalogue ON isbn = issued_book_isbn GROUP BY ALL)
    SELECT shelf AS category,
           CAST(row_number() OVER (PARTITION BY shelf ORDER BY n_loans DESC, isbn) AS INT) AS rank_no,
           isbn, book_title, n_loans, n_members
    FROM borrowed QUALIFY rank_no <= 10"""

MEMBER_ACTIVITY = f"""
    WITH {_DEDUPLICATED_CTES},
    flagged AS (SELECT *, NOT {is_in("issued_id", "return_status", "issued_id")} AS is_open FROM loans)
    SELECT member_id, count(issued_id) AS n_loans, count(DISTINCT issued_book_isbn) AS n_books,
           count(*) FILTER (is_open) AS n_open, min(issued_date) AS first_loan, max(issued_date) AS last_loan
    FROM people LEFT JOIN flagged ON member_id = issued_member_id GROUP BY member_id"""

DAILY_OPEN_LOANS = f"""
    WITH {_DEDUPLICATED_CTES},
    changes(event_day, change) AS (
        SELECT issued_date, 1 FROM loans WHERE issued_date IS NOT NULL
        UNION ALL
        SELECT min({day("return_date")}), -1 FROM loans JOIN return_status USING (issued_id)
        WHERE {day("return_date")} >= issued_date GROUP BY issued_id)
    SELECT event_day, count(*) FILTER (change = 1) AS n_opened, count(*) FILTER (change = -1) AS n_closed,
           CAST(sum(sum(change)) OVER (ORDER BY event_day) AS BIGINT) AS n_open
    FROM changes GROUP BY event_day"""

LOAN_PRICE_AS_OF = f"""
    WITH {_DEDUPLICATED_CTES}
    SELECT issued_id, issued_date, exported_at AS priced_at, {amount("rental_price")} AS rental_price
    FROM loans LEFT JOIN book_updates ON isbn = issued_book_isbn AND exported_at <= CAST(issued_date AS TIMESTAMP)
    QUALIFY row_number() OVER (PARTITION BY issued_id ORDER BY exported_at DESC, update_id DESC) = 1"""
