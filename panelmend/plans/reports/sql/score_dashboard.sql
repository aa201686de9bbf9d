SELECT pontuacao_de_credito, count(*) AS n_rows, count(DISTINCT id_do_cliente) AS n_customers,
    (SELECT count(DISTINCT customer_id) FROM records) AS total_customers,
    n_customers / nullif((SELECT count(DISTINCT customer_id) FROM records), 0) AS customer_share,
    avg(renda_anual) AS mean_income
FROM calendar_panel
GROUP BY pontuacao_de_credito
