WITH winners AS (
    SELECT src, id, customer_id, credit_score, income
    FROM feed
    WHERE id IS NOT NULL
    QUALIFY recency = max(recency) OVER (PARTITION BY id)
), merged AS (
    SELECT src, id, customer_id, credit_score, income FROM cells ANTI JOIN winners USING (id)
    UNION ALL
    SELECT * FROM winners
), affected AS (
    SELECT customer_id FROM winners UNION SELECT customer_id FROM records SEMI JOIN winners USING (id)
), votes AS (
    SELECT *, count(credit_score) OVER (PARTITION BY customer_id, credit_score) AS for_score,
        count(income) OVER (PARTITION BY customer_id, income) AS for_income
    FROM merged SEMI JOIN affected USING (customer_id)
)
SELECT customer_id AS id_do_cliente, count(*) AS n_rows, count(*) FILTER (src = 'update') AS n_from_updates,
    first(credit_score ORDER BY for_score DESC, credit_score) AS pontuacao_de_credito,
    first(income ORDER BY for_income DESC, income) AS renda_anual
FROM votes
GROUP BY customer_id
