WITH customers AS (
    SELECT id_do_cliente, max(saldo_devedor) / max(renda_anual) AS ratio,
        count(*) FILTER (pontuacao_de_credito = 'Poor') > 0 AS was_poor
    FROM prior_banking
    WHERE id_do_cliente IS NOT NULL
    GROUP BY ALL
    HAVING count(saldo_devedor) > 0 AND max(renda_anual) > 0
), ranked AS (
    SELECT *, 10 * (row_number() OVER (ORDER BY ratio, id_do_cliente) - 1) // count(*) OVER () + 1 AS decile
    FROM customers
)
SELECT decile::INT AS decile, count(*) AS n_customers, min(ratio) AS min_ratio, max(ratio) AS max_ratio,
    avg(ratio) AS mean_ratio, avg(was_poor::INT) AS poor_share
FROM ranked
GROUP BY ALL
