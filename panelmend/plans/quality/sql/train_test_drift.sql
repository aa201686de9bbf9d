WITH counts AS (
    SELECT column_name, bucket, count(*) FILTER (src = 'train') AS n_train, count(*) FILTER (src = 'test') AS n_test
    FROM (
        SELECT src, credit_mix, payment_behaviour, payment_of_min_amount,
            CASE WHEN n_credit_utilization_ratio IS NOT NULL
                THEN least(greatest(floor(n_credit_utilization_ratio / 5), 0), 19)::INT::VARCHAR
                END AS credit_utilization_ratio,
            CASE WHEN n_num_credit_inquiries IS NOT NULL
                THEN least(greatest(floor(n_num_credit_inquiries / 5), 0), 19)::INT::VARCHAR END AS num_credit_inquiries
        FROM cells
    ) UNPIVOT INCLUDE NULLS (bucket FOR column_name IN (COLUMNS(* EXCLUDE src)))
    GROUP BY ALL
), shares AS (
    SELECT column_name,
        (n_train + 0.5)::DOUBLE / (sum(n_train) OVER same + count(*) OVER same / 2) AS p,
        (n_test + 0.5)::DOUBLE / (sum(n_test) OVER same + count(*) OVER same / 2) AS q
    FROM counts
    WINDOW same AS (PARTITION BY column_name)
)
SELECT column_name, count(*) AS n_buckets, sum((q - p) * ln(q / p)) AS psi, max(abs(q - p)) AS max_shift
FROM shares
GROUP BY ALL
