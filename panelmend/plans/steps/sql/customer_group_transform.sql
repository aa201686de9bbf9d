SELECT src, row_no, n_credit_utilization_ratio AS utilisation,
    avg(n_credit_utilization_ratio) OVER (PARTITION BY history) AS customer_mean,
    max(n_credit_utilization_ratio) OVER (PARTITION BY history ORDER BY step) AS running_peak
FROM cells
