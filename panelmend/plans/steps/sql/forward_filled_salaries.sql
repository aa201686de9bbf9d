SELECT src, row_no, arg_max(salary, step) OVER (PARTITION BY history ORDER BY step) AS monthly_inhand_salary FROM cells
