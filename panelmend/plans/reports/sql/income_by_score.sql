WITH marked AS (
    SELECT pontuacao_de_credito, renda_anual,
        CASE WHEN id_do_cliente IS NOT NULL AND row_number() OVER customer = 1
            THEN avg(renda_anual) OVER customer END AS customer_income
    FROM prior_banking
    WINDOW customer AS (PARTITION BY pontuacao_de_credito, id_do_cliente)
)
SELECT pontuacao_de_credito, avg(renda_anual) AS monthly_mean, sum(renda_anual) AS monthly_sum,
    count(customer_income) AS n_customers, avg(customer_income) AS customer_mean, sum(customer_income) AS customer_sum
FROM marked
GROUP BY ALL
