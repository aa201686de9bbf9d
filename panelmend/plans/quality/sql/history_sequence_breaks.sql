WITH kept AS (
    SELECT src, row_no, customer_id, month_no, history_months, history_months - month_no AS shift
    FROM cells
    WHERE customer_id IS NOT NULL AND shift IS NOT NULL
), usual AS (
    SELECT customer_id, shift AS usual_shift
    FROM kept
    GROUP BY customer_id, shift
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, shift) = 1
)
SELECT src, row_no, customer_id AS id_do_cliente, month_no, history_months, usual_shift + month_no AS expected_months
FROM kept JOIN usual USING (customer_id)
WHERE shift <> usual_shift
