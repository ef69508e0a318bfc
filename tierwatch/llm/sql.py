"""DuckDB reference queries that reproduce the output of some corpus jobs from the input tables."""

# Compute exact Jaccard similarity for all pairs sharing a shingle, then find connected components.
NEAR_DUPLICATE_DOCUMENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(words[2:]) AS next_word
        FROM worded
    )
    WHERE next_word IS NOT NULL OR n_words = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), intersections AS (
    SELECT own.doc_id AS a, other.doc_id AS b, count(*) AS shared
    FROM shingles AS own JOIN shingles AS other USING (shingle)
    GROUP BY a, b
), links AS MATERIALIZED (
    SELECT a, b
    FROM intersections JOIN sizes AS own ON own.doc_id = a JOIN sizes AS other ON other.doc_id = b
    WHERE 100 * shared >= 80 * (own.n_shingles + other.n_shingles - shared)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""
