SELECT column_name, value, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
    max(value) OVER (PARTITION BY column_name) AS range_max
FROM ranged_numbers
WHERE value BETWEEN low AND high
GROUP BY column_name, value
