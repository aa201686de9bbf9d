SELECT low::INT AS bin_low, (low + 4)::INT AS bin_high, count(n_age) AS n_rows
FROM range(0, 120, 4) AS bins(low)
    LEFT JOIN cells ON n_age >= low AND n_age < low + CASE WHEN low = 116 THEN 5 ELSE 4 END
GROUP BY ALL
