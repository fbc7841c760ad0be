"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

EXACT_COPIES = r"""
WITH bodies AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY body ORDER BY characters DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size, doc_id = keep_id AS kept,
       sha256(body) AS text_sha256
FROM bodies
"""
