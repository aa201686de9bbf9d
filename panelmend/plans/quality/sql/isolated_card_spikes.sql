SELECT src, row_no, customer_id AS id_do_cliente, n_num_credit_card AS spike_value,
    lag(n_num_credit_card) OVER months AS usual_value
FROM cells
WHERE customer_id IS NOT NULL AND n_num_credit_card IS NOT NULL
WINDOW months AS (PARTITION BY customer_id ORDER BY step)
QUALIFY spike_value NOT BETWEEN 0 AND 10 AND usual_value BETWEEN 0 AND 10
    AND usual_value = lead(n_num_credit_card) OVER months
