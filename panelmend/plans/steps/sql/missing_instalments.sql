SELECT src, row_no, loans AS num_of_loan, instalment AS total_emi_per_month
FROM cells
WHERE loans > 0 AND (instalment IS NULL OR instalment = 0)
