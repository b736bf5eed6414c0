"""DuckDB reference SQL for the deduplication queries, run against a `documents` view."""

EXACT_DUPLICATE_GROUPS = r"""
WITH compared AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM compared
"""

WORDS_OUTSIDE_REPEATS = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS n_words
    FROM split
), runs AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
    FROM numbered
), repeats AS (
    SELECT doc_id, word, place, place + 19 <= n_words
           AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS is_repeat
    FROM runs
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
