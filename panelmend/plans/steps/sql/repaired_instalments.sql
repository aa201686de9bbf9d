SELECT src, row_no, try_cast(s_num_of_loan AS BIGINT) AS num_of_loan,
    CASE WHEN loans = 0 THEN instalment
        ELSE coalesce(nullif(instalment, 0), median(nullif(instalment, 0)) OVER (PARTITION BY history), 0)
        END AS total_emi_per_month
FROM cells
