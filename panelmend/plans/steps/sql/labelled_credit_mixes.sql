SELECT src, row_no, CASE WHEN mix_text = '' THEN 'Not Specific' ELSE mix_text END AS credit_mix FROM cells
