-- Extract rows and distinct updates with every cell read on its own: n_* are unrounded numbers.
WITH texts AS (
    SELECT * FROM records
    UNION ALL BY NAME
    SELECT DISTINCT 'update' AS src, update_id AS row_no, * FROM credit_updates
), scrubbed AS (
    SELECT *,
        regexp_replace(COLUMNS('^(age|num_of_loan|num_of_delayed_payment)$'), '[^0-9]', '', 'g') AS "s_\1",
        regexp_replace(COLUMNS('^(annual_income|changed_credit_limit|outstanding_debt|amount_invested_monthly)$'),
            '[^0-9.]', '', 'g') AS "s_\1",
        COLUMNS('^(monthly_inhand_salary|num_bank_accounts|num_credit_card|interest_rate|monthly_balance)$') AS "s_\1",
        COLUMNS('^(delay_from_due_date|num_credit_inquiries|credit_utilization_ratio|total_emi_per_month)$') AS "s_\1"
    FROM texts
), parsed AS (
    SELECT *,
        nullif(nullif(try_cast(regexp_extract(COLUMNS('^s_(.*)'),
            '^[\s\v]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\v]*$', 1) AS DOUBLE),
            'inf'::DOUBLE), '-inf'::DOUBLE) AS "n_\1"
    FROM scrubbed
)
SELECT *,
    CASE WHEN full_name IS NOT NULL THEN coalesce(array_to_string(list_transform(
        regexp_extract_all(regexp_replace(full_name, '[^A-Za-z.\s\v\x85\pZ]', '', 'g'), '[A-Za-z]+|[^A-Za-z]+'),
        lambda run: upper(run[1]) || lower(run[2:])), ''), '') END AS name_text,
    regexp_replace(ssn, '[^0-9]', '', 'g') AS ssn_digits,
    nullif(nullif(regexp_replace(regexp_replace(occupation, '[^A-Za-z\s\v\x85\pZ]', ' ', 'g'),
        '^[^A-Za-z]+|[^A-Za-z]+$', '', 'g'), ''), 'Valor ausente') AS occupation_text,
    regexp_replace(regexp_replace(credit_mix, '[^A-Za-z\s\v\x85\pZ]', '', 'g'),
        '^[^A-Za-z]+|[^A-Za-z]+$', '', 'g') AS mix_text,
    nullif(regexp_replace(payment_behaviour, '[^A-Za-z,_]', '', 'g'), '') AS behaviour_text,
    try_cast(regexp_extract(credit_history_age, '([0-9]+)[\s\v\x85\pZ]+Year', 1) AS BIGINT) AS years,
    try_cast(regexp_extract(credit_history_age, '([0-9]+)[\s\v\x85\pZ]+Month', 1) AS BIGINT) AS months,
    try_cast(years::HUGEINT * 12 + months AS BIGINT) AS history_months,
    CASE payment_of_min_amount WHEN 'No' THEN 0 WHEN 'Yes' THEN 1 WHEN 'NM' THEN 2 END::BIGINT AS minimum_code,
    round_even(n_annual_income * 100, 0) / 100 AS income,
    round_even(n_monthly_inhand_salary * 100, 0) / 100 AS salary,
    round_even(n_outstanding_debt * 100, 0) / 100 AS debt,
    round_even(n_credit_utilization_ratio * 100, 0) / 100 AS utilisation,
    round_even(n_total_emi_per_month * 100, 0) / 100 AS instalment,
    round_even(n_amount_invested_monthly * 100, 0) / 100 AS invested,
    round_even(n_monthly_balance * 100, 0) / 100 AS balance,
    try_cast(round_even(n_num_bank_accounts, 0) AS BIGINT) AS accounts,
    try_cast(round_even(n_delay_from_due_date, 0) AS BIGINT) AS delay,
    try_cast(round_even(n_changed_credit_limit, 0) AS BIGINT) AS limit_change,
    try_cast(round_even(n_num_credit_inquiries, 0) AS BIGINT) AS inquiries,
    coalesce(try_cast(s_num_of_loan AS BIGINT), 0) AS loans,
    CASE WHEN n_age <= 56 THEN n_age END::BIGINT AS valid_age,
    CASE WHEN n_num_credit_card BETWEEN 0 AND 10 THEN n_num_credit_card END AS valid_cards,
    CASE WHEN n_num_of_delayed_payment <= 28 THEN n_num_of_delayed_payment END AS valid_late
FROM parsed
