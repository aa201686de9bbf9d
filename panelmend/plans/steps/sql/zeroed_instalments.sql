SELECT src, row_no, CASE WHEN loans = 0 THEN 0 ELSE instalment END AS total_emi_per_month FROM cells
