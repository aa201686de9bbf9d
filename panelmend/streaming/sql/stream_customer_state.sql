SELECT customer_id AS id_do_cliente, count(*) AS n_updates, arg_max(n_monthly_inhand_salary, recency) AS last_salary,
    arg_max(valid_age, recency) AS last_valid_age,
    first(n_interest_rate ORDER BY for_rate DESC, n_interest_rate) AS usual_rate
FROM (SELECT *, count(n_interest_rate) OVER (PARTITION BY customer_id, n_interest_rate) AS for_rate FROM feed)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
