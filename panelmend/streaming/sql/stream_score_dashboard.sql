WITH votes AS (
    SELECT customer_id, credit_score, count(credit_score) AS n_all, count(*) FILTER (src = 'train') AS n_old_rows,
        count(credit_score) FILTER (src = 'train') AS n_old
    FROM readings
    WHERE src <> 'test' AND customer_id IS NOT NULL
    GROUP BY ALL
), customers AS (
    SELECT first(credit_score ORDER BY n_all DESC, credit_score) AS class,
        first(credit_score ORDER BY n_old DESC, credit_score) FILTER (n_old > 0) AS old_class,
        sum(n_old_rows) = 0 AS is_new
    FROM votes
    GROUP BY customer_id
)
SELECT class AS pontuacao_de_credito, count(*) AS n_customers, count(*) FILTER (is_new) AS n_new,
    count(*) FILTER (NOT is_new AND class IS DISTINCT FROM old_class) AS n_moved
FROM customers
GROUP BY ALL
