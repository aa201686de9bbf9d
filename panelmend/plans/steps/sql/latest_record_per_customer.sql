SELECT customer_id, * EXCLUDE (customer_id, month_no, history)
FROM records
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY month_no DESC NULLS FIRST, src DESC, row_no DESC) = 1
