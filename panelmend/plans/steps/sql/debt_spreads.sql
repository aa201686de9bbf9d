SELECT src, row_no, debt AS outstanding_debt, max(debt) OVER whole - min(debt) OVER whole AS debt_spread
FROM cells
WINDOW whole AS (PARTITION BY history)
