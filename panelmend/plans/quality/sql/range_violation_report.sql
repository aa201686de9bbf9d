SELECT column_name, count(*) - count(value) AS n_missing, count(*) FILTER (value < 0) AS n_below,
    count(*) FILTER (value BETWEEN 0 AND bound) AS n_valid, count(*) FILTER (value > bound) AS n_above,
    count(DISTINCT customer_id) FILTER (value NOT BETWEEN 0 AND bound) AS customers_affected,
    count(DISTINCT customer_id) - count(DISTINCT customer_id) FILTER (value BETWEEN 0 AND bound)
        AS customers_without_valid
FROM ranged_numbers
GROUP BY ALL
