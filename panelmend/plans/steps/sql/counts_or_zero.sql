SELECT src, row_no, loans AS num_of_loan,
    coalesce(try_cast(s_num_of_delayed_payment AS BIGINT), 0) AS num_of_delayed_payment
FROM cells
