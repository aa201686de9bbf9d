-- The customer id of each extract row once it has been through a raw CSV file.
SELECT src, CASE WHEN customer_id NOT IN (SELECT unnest(tokens) FROM missing_tokens) THEN customer_id END AS customer_id
FROM records
