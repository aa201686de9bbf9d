SELECT src, row_no,
    nullif(nullif(try_cast(regexp_extract(
        COLUMNS(['annual_income', 'monthly_inhand_salary', 'outstanding_debt', 'credit_utilization_ratio',
            'total_emi_per_month', 'amount_invested_monthly', 'monthly_balance']),
        '^[\s\v]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\v]*$', 1) AS DOUBLE),
        'inf'::DOUBLE), '-inf'::DOUBLE)
FROM records
