WITH neighbours AS (
    SELECT column_name, truth, step, lag(truth) OVER known AS y0, lead(truth) OVER known AS y1,
        lag(step) OVER known AS x0, lead(step) OVER known AS x1
    FROM (
        SELECT history, step, salary AS monthly_inhand_salary, limit_change::DOUBLE AS changed_credit_limit,
            inquiries::DOUBLE AS num_credit_inquiries, history_months::DOUBLE AS credit_history_age
        FROM cells
    ) UNPIVOT (truth FOR column_name IN (COLUMNS(* EXCLUDE (history, step))))
    WINDOW known AS (PARTITION BY column_name, history ORDER BY step)
)
SELECT column_name, method, count(*) AS n_cells, avg(abs(guess - truth)) AS mean_error,
    avg((abs(guess - truth) <= 0.01 * abs(truth))::INT) AS hit_share
FROM (
    SELECT column_name, truth, coalesce(y0, y1) AS carry_fill,
        coalesce((y1 - y0) / (x1 - x0) * (step - x0) + y0, y0, y1) AS interpolate_linear
    FROM neighbours
) UNPIVOT (guess FOR method IN (carry_fill, interpolate_linear))
GROUP BY ALL
