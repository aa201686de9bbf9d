SELECT src, row_no, nullif(nullif(nullif(COLUMNS(['occupation', 'payment_behaviour']), 'Valor ausente'), ''), ' ')
FROM records
