SELECT customer_id AS id_do_cliente, count(*) AS n_rows,
    count(*) FILTER (n_num_of_delayed_payment BETWEEN 25 AND 30) AS rows_in_range,
    count(DISTINCT month_no) FILTER (n_num_of_delayed_payment BETWEEN 25 AND 30) AS months_in_range,
    CASE WHEN months_in_range >= 3 THEN 'steady' ELSE 'spike' END AS pattern
FROM cells
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING rows_in_range > 0
