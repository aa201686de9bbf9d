SELECT src, row_no, CASE WHEN loans = 0 THEN 'No Loan' ELSE type_of_loan END AS type_of_loan FROM cells
