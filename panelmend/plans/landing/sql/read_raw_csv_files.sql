WITH readable AS (
    SELECT line_id, download_date, file_name, names AS n,
        list_transform(fields, lambda field: CASE WHEN NOT list_contains(tokens, field) THEN field END) AS f
    FROM (SELECT *, (SELECT tokens FROM missing_tokens) AS tokens FROM csv_lines)
    WHERE NOT is_header AND line_text <> '' AND NOT is_open AND len(fields) <= len(names)
)
SELECT line_id, download_date, file_name,
    f[list_position(n, 'id')] AS id,
    f[list_position(n, 'customer_id')] AS customer_id,
    f[list_position(n, 'month')] AS month_name,
    f[list_position(n, 'name')] AS full_name,
    f[list_position(n, 'age')] AS age,
    f[list_position(n, 'ssn')] AS ssn,
    f[list_position(n, 'occupation')] AS occupation,
    f[list_position(n, 'annual_income')] AS annual_income,
    f[list_position(n, 'monthly_inhand_salary')] AS monthly_inhand_salary,
    f[list_position(n, 'num_bank_accounts')] AS num_bank_accounts,
    f[list_position(n, 'num_credit_card')] AS num_credit_card,
    f[list_position(n, 'interest_rate')] AS interest_rate,
    f[list_position(n, 'num_of_loan')] AS num_of_loan,
    f[list_position(n, 'type_of_loan')] AS type_of_loan,
    f[list_position(n, 'delay_from_due_date')] AS delay_from_due_date,
    f[list_position(n, 'num_of_delayed_payment')] AS num_of_delayed_payment,
    f[list_position(n, 'changed_credit_limit')] AS changed_credit_limit,
    f[list_position(n, 'num_credit_inquiries')] AS num_credit_inquiries,
    f[list_position(n, 'credit_mix')] AS credit_mix,
    f[list_position(n, 'outstanding_debt')] AS outstanding_debt,
    f[list_position(n, 'credit_utilization_ratio')] AS credit_utilization_ratio,
    f[list_position(n, 'credit_history_age')] AS credit_history_age,
    f[list_position(n, 'payment_of_min_amount')] AS payment_of_min_amount,
    f[list_position(n, 'total_emi_per_month')] AS total_emi_per_month,
    f[list_position(n, 'amount_invested_monthly')] AS amount_invested_monthly,
    f[list_position(n, 'payment_behaviour')] AS payment_behaviour,
    f[list_position(n, 'monthly_balance')] AS monthly_balance,
    f[list_position(n, 'credit_score')] AS credit_score
FROM readable
