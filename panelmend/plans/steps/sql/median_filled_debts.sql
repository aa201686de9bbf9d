SELECT src, row_no, coalesce(debt, median(debt) OVER (PARTITION BY history)) AS outstanding_debt FROM cells
