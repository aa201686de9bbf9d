SELECT src, row_no, CASE WHEN month_no IS NOT NULL THEN month_name END AS month_name, month_no FROM records
