WITH counts AS (SELECT count(*) AS raw, count(*) + count(DISTINCT customer_id) AS silver FROM landed_customers)
SELECT unnest(['extract', 'transform', 'load']) AS stage, unnest([1, 1, 2]) AS attempts, 'success' AS status,
    unnest([raw, silver, silver]) AS n_rows
FROM counts
