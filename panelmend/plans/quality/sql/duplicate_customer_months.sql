WITH versions AS (
    SELECT customer_id, month_name, count(*) AS n_versions
    FROM (SELECT DISTINCT * EXCLUDE (src, row_no, credit_score) FROM records)
    GROUP BY ALL
)
SELECT customer_id, month_name, count(*) AS n_rows, count(DISTINCT id) AS n_record_ids, n_versions,
    count(DISTINCT src) = 2 AS in_both_extracts
FROM records JOIN versions USING (customer_id, month_name)
GROUP BY ALL
HAVING count(*) > 1
