"""DuckDB SQL equivalents of the jobs in ``maintenance``."""

from shelfload.queries.quality_sql import DUPLICATE_MEMBER_CLUSTERS
from shelfload.queries.shared_sql import (
    STAGED_COLUMNS,
    amount,
    day,
    is_in,
    names,
    shape,
    total,
    deduplicated_rows,
    union,
)

MEMBERS_FULL_REFRESH = (
    f"SELECT * REPLACE ({day('reg_date')} AS reg_date) FROM members_next"
)

MEMBERS_SNAPSHOT_DIFF = f"""
    WITH earlier AS (SELECT DISTINCT * FROM members), later AS (SELECT DISTINCT * FROM members_next),
    compared AS (
        SELECT member_id, e.member_id IS NULL AS added, l.member_id IS NULL AS removed,
               count(*) OVER (PARTITION BY member_id) > 1 AS contested,
               concat_ws(',', CASE WHEN e.member_name IS DISTINCT FROM l.member_name THEN 'member_name' END,
                              CASE WHEN e.member_address IS DISTINCT FROM l.member_address THEN 'member_address' END,
                              CASE WHEN {day("e.reg_date")} IS DISTINCT FROM {day("l.reg_date")} THEN 'reg_date' END
               ) AS differing
        FROM earlier e FULL JOIN later l USING (member_id) WHERE member_id IS NOT NULL)
    SELECT DISTINCT member_id,
           CASE WHEN contested THEN 'conflict' WHEN added THEN 'added'
                WHEN removed THEN 'removed' ELSE 'changed' END AS change_type,
           CASE WHEN change_type = 'changed' THEN differing END AS changed_columns
    FROM compared WHERE contested OR added OR removed OR differing <> ''"""


def _pattern_distribution_sql(table: str, column: str) -> str:
    return f"(SELECT {shape(column)} AS shape, count(*) / sum(count(*)) OVER () AS part FROM {table} GROUP BY 1)"


EXPORT_DRIFT = union(f"""
    SELECT '{column}' AS column_name,
           (SELECT avg(CAST({column} IS NULL AS INT)) FROM members) AS old_null_share,
           (SELECT avg(CAST({column} IS NULL AS INT)) FROM members_next) AS new_null_share,
           (SELECT count(DISTINCT {column}) FROM members) AS old_distinct,
           (SELECT count(DISTINCT {column}) FROM members_next) AS new_distinct,
           (SELECT CASE WHEN count(e.part) > 0 AND count(l.part) > 0
                        THEN sum(abs(coalesce(e.part, 0) - coalesce(l.part, 0))) / 2 END
            FROM {_pattern_distribution_sql("members", column)} e
            FULL JOIN {_pattern_distribution_sql("members_next", column)} l ON e.shape IS NOT DISTINCT FROM l.shape
           ) AS shape_distance""" for column in STAGED_COLUMNS["members"])

PLACEHOLDER_MEMBERS = f"""
    SELECT * REPLACE ({day("reg_date")} AS reg_date), false AS is_placeholder FROM members
    UNION ALL
    SELECT DISTINCT issued_member_id, NULL, NULL, NULL, true FROM issued_status
    WHERE issued_member_id IS NOT NULL AND NOT {is_in("issued_member_id", "members", "member_id")}"""

PURGE_DEPARTED_MEMBERS = f"""
    WITH departed AS (SELECT member_id FROM members EXCEPT SELECT member_id FROM members_next),
    loans AS (SELECT issued_id, {is_in("issued_member_id", "departed", "member_id")} AS deleted FROM issued_status),
    vanished AS (SELECT issued_id FROM loans GROUP BY issued_id HAVING bool_and(deleted)),
    fates(table_name, deleted) AS (
        SELECT 'members', {is_in("member_id", "departed", "member_id")} FROM members
        UNION ALL SELECT 'issued_status', deleted FROM loans
        UNION ALL SELECT 'return_status', {is_in("issued_id", "vanished", "issued_id")} FROM return_status
        UNION ALL VALUES ('members', NULL), ('issued_status', NULL), ('return_status', NULL))
    SELECT table_name, count(deleted) AS n_before, count(*) FILTER (deleted) AS n_deleted,
           count(*) FILTER (NOT deleted) AS n_after
    FROM fates GROUP BY table_name"""

LATEST_BOOK_UPDATES = f"""
    SELECT {names(STAGED_COLUMNS["books"])}, exported_at, update_id FROM book_updates WHERE isbn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY exported_at DESC, update_id DESC) = 1"""

BOOKS_UPSERT = f"""
    WITH starting AS {deduplicated_rows("books")}, latest AS ({LATEST_BOOK_UPDATES}),
    merged AS (
        SELECT *, 'kept' AS merge_action FROM starting WHERE NOT {is_in("isbn", "latest", "isbn")}
        UNION ALL
        SELECT * EXCLUDE (exported_at, update_id),
               CASE WHEN {is_in("isbn", "starting", "isbn")} THEN 'updated' ELSE 'inserted' END
        FROM latest)
    SELECT * REPLACE ({amount("rental_price")} AS rental_price) FROM merged"""

BOOK_PRICE_HISTORY = f"""
    WITH points AS (
        SELECT isbn, exported_at, {amount("rental_price")} AS price FROM book_updates WHERE isbn IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY isbn, exported_at ORDER BY update_id DESC) = 1),
    starts AS (
        SELECT * FROM points WINDOW book AS (PARTITION BY isbn ORDER BY exported_at)
        QUALIFY row_number() OVER book = 1 OR price IS DISTINCT FROM lag(price) OVER book)
    SELECT isbn, CAST(row_number() OVER book AS INT) AS version_no, price AS rental_price, exported_at AS valid_from,
           lead(exported_at) OVER book AS valid_to
    FROM starts WINDOW book AS (PARTITION BY isbn ORDER BY exported_at)"""

LOANS_MONTH_RELOAD = f"""
    SELECT coalesce(strftime(issued_on, '%Y-%m'), 'unknown') AS issue_month, count(*) AS n_rows,
           count(DISTINCT issued_id) AS n_ids, min(issued_on) AS first_date, max(issued_on) AS last_date
    FROM (SELECT issued_id, {day("issued_date")} AS issued_on FROM issued_status) GROUP BY 1"""

_NEWEST_FIRST = "ORDER BY joined_on DESC NULLS LAST, member_id DESC"
MERGE_DUPLICATE_MEMBERS = f"""
    WITH cards AS (
        SELECT *, {day("reg_date")} AS joined_on,
               (SELECT count(*) FROM issued_status WHERE issued_member_id = member_id) AS n
        FROM {deduplicated_rows("members")} JOIN ({DUPLICATE_MEMBER_CLUSTERS}) USING (member_id)),
    merged AS (
        SELECT survivor_id, first(member_name {_NEWEST_FIRST}) FILTER (trim(member_name, ' ') <> '') AS member_name,
               first(member_address {_NEWEST_FIRST}) FILTER (trim(member_address, ' ') <> '') AS member_address,
               min(joined_on) AS reg_date, count(*) AS n_cards, {total("n")} AS n_loans,
               {total("CASE WHEN member_id <> survivor_id THEN n END")} AS n_moved
        FROM cards GROUP BY survivor_id)
    SELECT * RENAME (survivor_id AS member_id) FROM merged"""
