SELECT src, row_no, try_cast(s_age AS BIGINT) AS age, income AS annual_income, salary AS monthly_inhand_salary,
    try_cast(round_even(n_num_credit_card, 0) AS BIGINT) AS num_credit_card,
    try_cast(s_num_of_loan AS BIGINT) AS num_of_loan, delay AS delay_from_due_date,
    try_cast(n_num_of_delayed_payment AS BIGINT) AS num_of_delayed_payment, limit_change AS changed_credit_limit,
    inquiries AS num_credit_inquiries, debt AS outstanding_debt, utilisation AS credit_utilization_ratio,
    instalment AS total_emi_per_month, invested AS amount_invested_monthly, balance AS monthly_balance
FROM cells
