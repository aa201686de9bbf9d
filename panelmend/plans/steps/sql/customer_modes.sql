WITH votes AS (
    SELECT customer_id, occupation, credit_score, n_interest_rate AS rate,
        count(occupation) OVER (PARTITION BY customer_id, occupation) AS for_occupation,
        count(credit_score) OVER (PARTITION BY customer_id, credit_score) AS for_score,
        count(n_interest_rate) OVER (PARTITION BY customer_id, n_interest_rate) AS for_rate
    FROM cells
    WHERE customer_id IS NOT NULL
)
SELECT customer_id AS id_do_cliente,
    first(occupation ORDER BY for_occupation DESC, occupation) AS occupation_mode,
    max(for_occupation) AS occupation_votes,
    first(credit_score ORDER BY for_score DESC, credit_score) AS score_mode, max(for_score) AS score_votes,
    first(rate ORDER BY for_rate DESC, rate) AS rate_mode, max(for_rate) AS rate_votes
FROM votes
GROUP BY customer_id
