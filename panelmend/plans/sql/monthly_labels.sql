-- One known score per customer and month.
SELECT customer_id, month_no, arg_max(credit_score, row_no) AS score
FROM records
WHERE customer_id IS NOT NULL AND month_no IS NOT NULL AND credit_score IN ('Good', 'Standard', 'Poor')
GROUP BY ALL
