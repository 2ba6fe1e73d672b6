"""Brute-force DuckDB reference queries for two of the jobs. Input tables must have unique ids."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+') AS w FROM documents),
places AS (
    SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM words
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM places QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS w FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS w FROM benchmark),
windows AS (
    SELECT item_id, item_place, least(len(w), 10) AS size, w[item_place:item_place + 9] AS words
    FROM items, unnest(range(1, greatest(len(w) - 9, 1) + 1)) AS p(item_place) WHERE len(w) > 0
),
ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS words
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM docs)
),
runs AS (
    SELECT doc_id, place, size, words[1:size] AS words
    FROM ahead, (SELECT DISTINCT size FROM windows)
),
hits AS (SELECT * EXCLUDE (words) FROM runs JOIN windows USING (size, words)),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS ids
    FROM hits, unnest(range(place, place + size)) AS c(word) GROUP BY doc_id
),
chained AS (
    SELECT *, place - item_place AS shift, place - row_number() OVER (
        PARTITION BY doc_id, item_id, place - item_place ORDER BY place
    ) AS chain
    FROM hits
),
longest AS (
    SELECT doc_id, max(length) AS longest_match FROM (
        SELECT doc_id, count(*) + max(size) - 1 AS length
        FROM chained GROUP BY doc_id, item_id, shift, chain
    ) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated,
    coalesce(longest_match, 0) AS longest_match
FROM docs LEFT JOIN covered USING (doc_id) LEFT JOIN longest USING (doc_id)
"""
