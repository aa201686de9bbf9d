SELECT src, row_no, coalesce(valid_late, median(valid_late) OVER (PARTITION BY history), 0) AS num_of_delayed_payment
FROM cells
