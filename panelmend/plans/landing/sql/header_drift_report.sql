WITH headers AS (
    SELECT download_date, file_name, names,
        ['id', 'customer_id', 'month', 'name', 'age', 'ssn', 'occupation', 'annual_income', 'monthly_inhand_salary',
            'num_bank_accounts', 'num_credit_card', 'interest_rate', 'num_of_loan', 'type_of_loan',
            'delay_from_due_date', 'num_of_delayed_payment', 'changed_credit_limit', 'num_credit_inquiries',
            'credit_mix', 'outstanding_debt', 'credit_utilization_ratio', 'credit_history_age',
            'payment_of_min_amount', 'total_emi_per_month', 'amount_invested_monthly', 'payment_behaviour',
            'monthly_balance'] || CASE WHEN starts_with(file_name, 'test') THEN [] ELSE ['credit_score'] END AS expected
    FROM csv_lines
    WHERE is_header
), placed AS (
    SELECT *,
        list_filter(list_transform(expected, lambda e: list_position(names, e)), lambda p: p IS NOT NULL) AS places
    FROM headers
)
SELECT download_date, file_name, len(names)::INT AS n_columns,
    list_sort(list_filter(expected, lambda e: NOT list_contains(names, e))) AS missing_columns,
    list_sort(list_distinct(list_filter(names, lambda n: NOT list_contains(expected, n)))) AS extra_columns,
    places <> list_sort(places) AS reordered
FROM placed
