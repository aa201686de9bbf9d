SELECT src, row_no, regexp_replace(COLUMNS(['occupation', 'credit_mix']), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
FROM records
