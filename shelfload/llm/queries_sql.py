"""Brute-force DuckDB reference queries, used to test the predefined corpus jobs that can be expressed in SQL."""

REPEATED_PASSAGES = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM worded),
runs AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed),
judged AS (
    SELECT *, place + 12 <= n AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats FROM runs),
covered AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

ARCHIVE_PAGES = """
WITH measured AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           CASE WHEN payload_bytes >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS original
    FROM pages)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN original IS NULL THEN 'response' ELSE 'revisit' END AS record_type, original AS refers_to
FROM measured
"""

_LOWER_CASED = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

COMMON_LINES = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
placed AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, regexp_replace({_LOWER_CASED.format("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM placed),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
judged AS (SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

_WORDS = rf"regexp_extract_all({_LOWER_CASED.format('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH worded AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, n, unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM items WHERE n > 0),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS place,
           unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM worded JOIN (SELECT DISTINCT n FROM windows) ON n <= len(words)),
hit AS (SELECT doc_id, item_id, unnest(range(place, place + n)) AS place FROM runs JOIN windows USING (run)),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS hits, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids FROM hit GROUP BY 1)
SELECT doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, hits IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (doc_id)
"""
