WITH ends AS (
    SELECT src, row_no, step, arg_max(balance, step) OVER up_to AS y0, arg_min(balance, step) OVER onward AS y1,
        max(step) FILTER (balance IS NOT NULL) OVER up_to AS x0,
        min(step) FILTER (balance IS NOT NULL) OVER onward AS x1
    FROM cells
    WINDOW up_to AS (PARTITION BY history ORDER BY step), onward AS (PARTITION BY history ORDER BY step DESC)
)
SELECT src, row_no,
    CASE WHEN x0 < x1 THEN (y1 - y0) / (x1 - x0) * (step - x0) + y0 ELSE coalesce(y0, y1) END AS monthly_balance
FROM ends
