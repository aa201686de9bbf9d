WITH texts AS (
    SELECT src, column_name, cell,
        try_cast(regexp_extract(cell, '^[\s\v]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\v]*$', 1)
            AS DOUBLE) AS number
    FROM (SELECT * EXCLUDE (row_no, month_no, history) FROM records)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE src)))
), expected AS (
    SELECT 'test' AS src, column_name FROM (DESCRIBE credit_test)
    UNION ALL
    SELECT 'train', column_name FROM (DESCRIBE credit_train)
)
SELECT src, column_name, count(texts.src) AS n_rows, count(texts.src) - count(cell) AS n_null,
    count(*) FILTER (regexp_full_match(cell, '[\s\v\x85\pZ]*')) AS n_blank,
    count(*) FILTER (isfinite(number)) AS n_numeric, count(DISTINCT cell) AS n_distinct,
    max(length(cell))::INT AS max_length, min(number) FILTER (isfinite(number)) AS min_number,
    max(number) FILTER (isfinite(number)) AS max_number
FROM expected LEFT JOIN texts USING (src, column_name)
WHERE column_name <> 'row_no'
GROUP BY ALL
