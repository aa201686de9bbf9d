SELECT 'interest_rate' AS column_name, n_interest_rate AS value, count(*) AS n_rows,
    count(DISTINCT customer_id) AS n_entities, max(n_interest_rate) OVER () AS range_max
FROM cells
WHERE n_interest_rate BETWEEN 25 AND 100
GROUP BY n_interest_rate
