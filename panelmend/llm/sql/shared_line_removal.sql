WITH texts AS (
    SELECT row_number() OVER () AS doc, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), keyed AS MATERIALIZED (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM (SELECT doc, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM texts)
), verdicts AS (
    SELECT line_key, line_key <> '' AND count(DISTINCT doc) >= 10 AS is_shared FROM keyed GROUP BY line_key
)
SELECT doc_id,
    count(*) AS n_lines,
    count(*) FILTER (is_shared) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_shared), '')) AS kept_sha256
FROM keyed JOIN verdicts USING (line_key)
GROUP BY doc, doc_id
