WITH dirty AS (
    SELECT column_name, regexp_replace(cell, '[0-9]+', '9', 'g') AS pattern, count(*) AS n_cells, min(cell) AS example
    FROM records UNPIVOT (cell FOR column_name IN (age, annual_income, num_of_loan, num_of_delayed_payment,
        changed_credit_limit, outstanding_debt, amount_invested_monthly, monthly_balance))
    WHERE isfinite(try_cast(regexp_extract(cell,
        '^[\s\v]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\v]*$', 1) AS DOUBLE)) IS NOT TRUE
    GROUP BY ALL
)
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY n_cells DESC, pattern))::INT AS place,
    pattern, n_cells, example
FROM dirty
QUALIFY place <= 10
