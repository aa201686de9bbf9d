SELECT src, row_no, coalesce(mix_text, usual_mix, 'Not Specific') AS credit_mix FROM cells JOIN modes USING (history)
