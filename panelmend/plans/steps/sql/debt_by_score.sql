WITH marked AS (
    SELECT pontuacao_de_credito, saldo_devedor,
        CASE WHEN id_do_cliente IS NOT NULL AND row_number() OVER customer = 1
            THEN avg(saldo_devedor) OVER customer END AS customer_debt
    FROM prior_banking
    WINDOW customer AS (PARTITION BY pontuacao_de_credito, id_do_cliente)
)
SELECT pontuacao_de_credito, avg(saldo_devedor) AS row_mean, sum(saldo_devedor) AS row_sum,
    count(customer_debt) AS n_entities, avg(customer_debt) AS entity_mean, sum(customer_debt) AS entity_sum
FROM marked
GROUP BY ALL
