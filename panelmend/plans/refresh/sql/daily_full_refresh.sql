WITH counts AS (SELECT count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers FROM landed_customers)
SELECT 'raw' AS layer, src AS table_name, count(landed.src) AS n_rows, count(DISTINCT customer_id) AS n_customers
FROM (VALUES ('test'), ('train')) AS extracts(src) LEFT JOIN landed_customers AS landed USING (src)
GROUP BY ALL
UNION ALL SELECT 'bronze', 'panel', n_rows, n_customers FROM counts
UNION ALL SELECT unnest(['silver', 'published']), 'dados_pessoais', n_customers, n_customers FROM counts
UNION ALL SELECT unnest(['silver', 'published']), 'dados_bancarios', n_rows, n_customers FROM counts
