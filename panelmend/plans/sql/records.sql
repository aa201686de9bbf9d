-- Both extracts stacked, with the calendar number of the month.
SELECT *,
    list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September',
        'October', 'November', 'December'], month_name) AS month_no,
    -- A row without a customer id is a history of its own.
    coalesce('customer ' || customer_id, src || row_no) AS history
FROM (
    SELECT 'test' AS src, * FROM credit_test
    UNION ALL BY NAME
    SELECT 'train' AS src, * FROM credit_train
)
