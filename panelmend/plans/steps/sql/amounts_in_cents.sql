SELECT src, row_no, income AS annual_income, salary AS monthly_inhand_salary, debt AS outstanding_debt,
    utilisation AS credit_utilization_ratio, instalment AS total_emi_per_month, invested AS amount_invested_monthly,
    balance AS monthly_balance
FROM cells
