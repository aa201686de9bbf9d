-- The readings of the extract rows, with each row's place in its customer's calendar history.
SELECT *, row_number() OVER (PARTITION BY history ORDER BY month_no NULLS LAST, src, row_no) AS step
FROM readings
WHERE src <> 'update'
