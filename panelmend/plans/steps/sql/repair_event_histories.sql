WITH ordered AS MATERIALIZED (
    SELECT event_id, user_id, CASE WHEN value BETWEEN 0 AND 100 THEN value END AS valid_value,
        row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS LAST, event_id, value NULLS LAST) AS step,
        CASE WHEN user_id IS NULL THEN step END AS alone
    FROM events
), ends AS (
    SELECT *, arg_max(valid_value, step) OVER up_to AS y0, arg_min(valid_value, step) OVER onward AS y1,
        max(step) FILTER (valid_value IS NOT NULL) OVER up_to AS x0,
        min(step) FILTER (valid_value IS NOT NULL) OVER onward AS x1
    FROM ordered
    WINDOW up_to AS (PARTITION BY user_id, alone ORDER BY step),
        onward AS (PARTITION BY user_id, alone ORDER BY step DESC)
)
SELECT event_id, user_id, valid_value, coalesce(y0, y1) AS carried,
    CASE WHEN x0 < x1 THEN (y1 - y0) / (x1 - x0) * (step - x0) + y0 ELSE coalesce(y0, y1) END AS interpolated,
    coalesce(valid_value, median(valid_value) OVER (PARTITION BY user_id, alone)) AS median_filled
FROM ends
