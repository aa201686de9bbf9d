SELECT * EXCLUDE (src, month_no, history) FROM records
