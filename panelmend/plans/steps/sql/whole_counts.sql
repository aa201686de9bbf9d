SELECT src, row_no, accounts AS num_bank_accounts, delay AS delay_from_due_date,
    limit_change AS changed_credit_limit, inquiries AS num_credit_inquiries
FROM cells
