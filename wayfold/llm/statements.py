"""Brute-force DuckDB reference SQL that defines the expected results of the exact queries."""

_SPACED_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PLAIN_WORDS = (
    rf"regexp_extract_all(coalesce({_LOWERED}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

MINHASH_NEAR_DEDUP_SQL = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_SPACED_WORDS.format(_LOWERED)} AS w FROM documents),
sets AS (
    SELECT doc_id, len(shingles) AS size, shingles
    FROM (SELECT doc_id, list_distinct(if(len(w) < 2, w, [
                     pair[1] || ' ' || pair[2] FOR pair IN list_zip(w[:-2], w[2:])])) AS shingles
          FROM worded)
),
held AS (SELECT doc_id, size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS src, b.doc_id AS dst FROM held a JOIN held b USING (shingle)
    GROUP BY src, dst, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS src FROM documents
    UNION SELECT doc_id, dst FROM reached JOIN links USING (src)
)
SELECT doc_id, size AS n_shingles, min(src) AS component_id, doc_id = component_id AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id, size
"""

BENCHMARK_DECONTAMINATION_SQL = f"""
WITH worded AS (SELECT doc_id, {_PLAIN_WORDS} AS w FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS} AS w, least(10, len(w)) AS width FROM benchmark),
phrases AS (
    SELECT item_id, unnest([w[i:i + width - 1] FOR i IN range(1, len(w) - width + 2)]) AS phrase
    FROM items WHERE width > 0
),
windows AS (
    SELECT doc_id, start, list(word) OVER (
               PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS start FROM worded)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + len(phrase))) AS place
    FROM (SELECT doc_id, start, ahead[:width] AS phrase
          FROM windows, (SELECT DISTINCT width FROM items)) JOIN phrases USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM worded) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

SUBSTRING_DEDUP_SQL = f"""
WITH worded AS (SELECT doc_id, {_SPACED_WORDS.format("text")} AS w FROM documents),
windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM worded)
),
judged AS (
    SELECT doc_id, place, word, len(ahead) = 35 AND count(*) OVER (
               PARTITION BY array_to_string(ahead, ' ')) > 1 AS repeats
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
