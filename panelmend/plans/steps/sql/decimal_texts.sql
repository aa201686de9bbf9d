SELECT src, row_no, s_annual_income AS annual_income, s_changed_credit_limit AS changed_credit_limit,
    s_outstanding_debt AS outstanding_debt, s_amount_invested_monthly AS amount_invested_monthly
FROM cells
