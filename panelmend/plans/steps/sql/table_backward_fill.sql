WITH forward AS (
    SELECT src, row_no, history, n_monthly_inhand_salary AS own,
        last_value(n_monthly_inhand_salary IGNORE NULLS) OVER (PARTITION BY history ORDER BY src, row_no) AS carried
    FROM cells
), backward AS (
    SELECT *, first_value(carried IGNORE NULLS) OVER rest AS salary,
        first_value(CASE WHEN carried IS NOT NULL THEN history END IGNORE NULLS) OVER rest AS donor
    FROM forward
    WINDOW rest AS (ORDER BY src, row_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT src, row_no, salary,
    CASE WHEN own IS NOT NULL THEN 'own' WHEN carried IS NOT NULL THEN 'forward' WHEN donor = history THEN 'backward'
        WHEN donor <> history THEN 'borrowed' ELSE 'none' END AS origin
FROM backward
