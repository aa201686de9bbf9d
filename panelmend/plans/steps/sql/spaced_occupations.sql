SELECT src, row_no, regexp_replace(occupation, '[^A-Za-z\s\v\x85\pZ]', ' ', 'g') AS occupation FROM records
