WITH marked AS (
    SELECT customer_id, credit_score, changed_at, recency,
        credit_score IS DISTINCT FROM lag(credit_score) OVER (PARTITION BY customer_id ORDER BY recency) AS is_start
    FROM feed
    WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL AND credit_score IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY customer_id ORDER BY recency) AS version FROM marked
)
SELECT customer_id AS id_do_cliente, version, credit_score, min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to,
    version = max(version) OVER (PARTITION BY customer_id) AS is_current, count(*) AS n_updates
FROM numbered
GROUP BY customer_id, version, credit_score
