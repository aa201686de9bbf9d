SELECT customer_id AS id_do_cliente, count(*) AS n_rows, median(n_monthly_inhand_salary) AS median_salary,
    median(n_monthly_balance) AS median_balance, median(n_credit_utilization_ratio) AS median_utilisation
FROM cells
WHERE customer_id IS NOT NULL
GROUP BY ALL
