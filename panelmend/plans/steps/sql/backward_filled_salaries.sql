SELECT src, row_no, arg_min(salary, step) OVER (PARTITION BY history ORDER BY step DESC) AS monthly_inhand_salary
FROM cells
