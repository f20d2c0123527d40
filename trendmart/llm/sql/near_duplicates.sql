WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward,
        lead(word, 3) OVER onward, lead(word, 4) OVER onward) AS shingle
    FROM placed
    WINDOW onward AS (PARTITION BY row_no ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
),
sets AS MATERIALIZED (
    SELECT row_no, doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (row_no) GROUP BY ALL
),
members AS (
    SELECT * FROM sets JOIN shingles USING (row_no)
),
links AS (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM members AS one JOIN members AS other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.row_no, other.row_no, one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reached(a, b) AS (
    SELECT a, b FROM links
    UNION
    SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a
),
smallest AS (
    SELECT a AS doc_id, min(b) AS other FROM reached GROUP BY a
)
SELECT doc_id, size AS n_shingles, least(doc_id, other) AS component_id,
    doc_id IS NOT DISTINCT FROM least(doc_id, other) AS kept
FROM sets LEFT JOIN smallest USING (doc_id)
