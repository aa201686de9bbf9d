-- The overlap of every two documents with a shingle in common, and the smallest id that links reach.
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc, concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own) AS shingle
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    WINDOW own AS (PARTITION BY doc ORDER BY place)
    QUALIFY place = 1 OR lead(word, 2) OVER own IS NOT NULL
), sized AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc) AS size FROM shingles
), linked AS MATERIALIZED (
    SELECT one.doc, other.doc AS partner
    FROM sized one JOIN sized other USING (shingle)
    WHERE one.doc <> other.doc
    GROUP BY one.doc, other.doc, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
), reached (doc, doc_id) AS (
    SELECT doc, doc_id FROM worded
    UNION
    SELECT partner, doc_id FROM reached JOIN linked USING (doc)
)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc = worded.doc) AS n_shingles,
    (SELECT min(reached.doc_id) FROM reached WHERE reached.doc = worded.doc) AS component_id,
    (SELECT count(*) FROM linked WHERE linked.doc = worded.doc) AS n_links
FROM worded
