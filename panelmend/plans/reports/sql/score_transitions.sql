SELECT a.score AS from_score, b.score AS to_score, count(*) AS n_transitions,
    count(DISTINCT a.customer_id) AS n_customers, count(*) / sum(count(*)) OVER (PARTITION BY a.score) AS probability
FROM monthly_labels a JOIN monthly_labels b ON a.customer_id = b.customer_id AND b.month_no = a.month_no + 1
GROUP BY a.score, b.score
