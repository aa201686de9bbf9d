WITH RECURSIVE classes AS (
    SELECT unnest(['Good', 'Standard', 'Poor']) AS score
), observed AS (
    SELECT a.score AS origin, b.score AS target, count(*) / sum(count(*)) OVER (PARTITION BY a.score) AS chance
    FROM monthly_labels a JOIN monthly_labels b ON a.customer_id = b.customer_id AND b.month_no = a.month_no + 1
    GROUP BY a.score, b.score
), chances AS (
    SELECT * FROM observed
    UNION ALL
    SELECT score, score, (score NOT IN (SELECT origin FROM observed))::DOUBLE FROM classes
), latest AS (
    SELECT customer_id, arg_max(score, month_no) AS score FROM monthly_labels GROUP BY ALL
), shares AS (
    SELECT 0 AS months_ahead, score AS credit_score, count(customer_id) / (SELECT count(*) FROM latest) AS share
    FROM classes LEFT JOIN latest USING (score)
    WHERE EXISTS (FROM latest)
    GROUP BY score
    UNION ALL
    SELECT months_ahead + 1, target, sum(share * chance)
    FROM shares JOIN chances ON credit_score = origin
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT * FROM shares
