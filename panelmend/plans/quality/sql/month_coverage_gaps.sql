WITH customers AS (
    SELECT customer_id AS id_do_cliente, bool_or(src = 'train') AS in_train, bool_or(src = 'test') AS in_test,
        min(month_no) AS first_month, max(month_no) AS last_month, list(DISTINCT coalesce(month_no, 0)) AS found
    FROM records
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT * EXCLUDE found, list_filter(range(1, 13), lambda m: NOT list_contains(found, m))::INT[] AS missing_months
    FROM customers
)
SELECT *, len(list_filter(missing_months, lambda m: m BETWEEN first_month AND last_month))::INT AS n_inner_gaps
FROM gaps
WHERE len(missing_months) > 0 OR NOT in_train OR NOT in_test
