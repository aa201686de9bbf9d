SELECT src, row_no, regexp_replace(full_name, '[^A-Za-z.\s\v\x85\pZ]', '', 'g') AS full_name,
    regexp_replace(credit_mix, '[^A-Za-z\s\v\x85\pZ]', '', 'g') AS credit_mix,
    regexp_replace(payment_behaviour, '[^A-Za-z,_]', '', 'g') AS payment_behaviour
FROM records
