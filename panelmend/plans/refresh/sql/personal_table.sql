SELECT customer_id AS id_do_cliente, usual_name AS nome, coalesce(arg_max(valid_age, step), 0) AS idade,
    usual_ssn AS ssn, usual_occupation AS profissao
FROM cells JOIN modes USING (history)
WHERE customer_id IS NOT NULL
GROUP BY ALL
