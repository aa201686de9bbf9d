SELECT pontuacao_de_credito, count(*) AS n_rows, count(DISTINCT id_do_cliente) AS n_customers,
    n_customers / nullif(sum(n_customers) OVER (), 0) AS customer_share
FROM prior_banking
GROUP BY pontuacao_de_credito
