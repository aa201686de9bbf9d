SELECT src, row_no, CASE WHEN delay < 0 THEN 0 ELSE delay END AS delay_from_due_date FROM cells
