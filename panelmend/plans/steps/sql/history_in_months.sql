SELECT src, row_no, history_months AS credit_history_age FROM cells
