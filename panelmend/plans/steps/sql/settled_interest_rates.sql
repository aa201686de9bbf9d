SELECT src, row_no, usual_rate AS interest_rate FROM cells JOIN modes USING (history)
