"""DuckDB reference queries for the corpus job outputs that SQL can express. Tests use them as expected results."""

_ASCII_LOWER_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, sha256(normal) AS text_sha256
FROM texts WINDOW equal AS (PARTITION BY normal)
"""

REPEATED_LINES_SQL = rf"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split
), keyed AS (
    SELECT *, regexp_replace({_ASCII_LOWER_TEMPLATE.format("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines
), common AS (
    SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> owner) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (owner IS NULL OR doc_id = owner), ''))
           AS kept_sha256
FROM keyed LEFT JOIN common USING (key) GROUP BY doc_id
"""
