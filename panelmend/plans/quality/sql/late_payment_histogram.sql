SELECT low::INT AS bin_low, (low + 5)::INT AS bin_high, count(late) AS n_rows
FROM range(20, 100, 5) AS bins(low)
    LEFT JOIN (SELECT n_num_of_delayed_payment AS late FROM cells)
    ON late >= low AND late < low + CASE WHEN low = 95 THEN 6 ELSE 5 END
GROUP BY ALL
