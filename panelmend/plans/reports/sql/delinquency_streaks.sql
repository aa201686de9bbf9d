WITH late AS (
    SELECT id_do_cliente, month_no, atraso_na_data_de_vencimento AS delay,
        month_no - dense_rank() OVER (PARTITION BY id_do_cliente ORDER BY month_no) AS run
    FROM banking
    WHERE id_do_cliente IS NOT NULL AND month_no IS NOT NULL AND delay >= 30
)
SELECT id_do_cliente, min(month_no) AS first_month, max(month_no) AS last_month,
    count(DISTINCT month_no)::INT AS n_months, max(delay) AS worst_delay
FROM late
GROUP BY id_do_cliente, run
