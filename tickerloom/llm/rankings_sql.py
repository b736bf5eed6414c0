"""DuckDB reference SQL for the ranking queries, over the `documents` and `benchmark` views."""

_LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TERMS = rf"unnest(regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

TOP_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array({_LOWERCASE_TEXT}, '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), frequent AS (
    SELECT lang, phrase, size, count(*) AS a
    FROM (SELECT lang, size, unnest([array_to_string(words[place:place + size - 1], ' ')
                                     FOR place IN range(1, len(words) - size + 2)]) AS phrase
          FROM pieces, range(1, 6) sizes(size))
    GROUP BY ALL HAVING a >= 100
), cuts AS (
    SELECT lang, phrase, a, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS cut
    FROM frequent own
    WHERE NOT EXISTS (
        FROM frequent longer
        WHERE longer.lang = own.lang AND longer.size > own.size AND longer.a >= own.a
          AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' '))
), scored AS (
    SELECT cuts.lang, cuts.phrase, cuts.a, head.a AS l, tail.a AS r, n,
           (1000::HUGEINT * cuts.a * n // (head.a::HUGEINT * tail.a))::BIGINT AS score
    FROM cuts JOIN totals USING (lang)
    JOIN frequent head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[:cut], ' ')
    JOIN frequent tail
      ON tail.lang = cuts.lang AND tail.phrase = array_to_string(words[cut + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""

BEST_MATCHING_DOCUMENTS = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, {_TERMS} AS term FROM documents) GROUP BY ALL
), lengths AS (
    SELECT doc_id, count(*) OVER () AS documents,
           10 + 90 * sum(tf) * count(*) OVER () // sum(sum(tf)) OVER () AS m
    FROM postings GROUP BY doc_id
), holders AS (
    SELECT term, count(*) AS df FROM postings GROUP BY term
), scored AS (
    SELECT item_id, doc_id,
           sum(floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERMS} AS term FROM benchmark)
    JOIN postings USING (term) JOIN holders USING (term) JOIN lengths USING (doc_id)
    GROUP BY ALL HAVING score > 0
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scored QUALIFY rank <= 10
"""
