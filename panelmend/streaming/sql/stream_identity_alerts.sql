SELECT update_id, customer_id,
    CASE WHEN customer_id IS NULL THEN 'no_customer_id' WHEN id_do_cliente IS NULL THEN 'unknown_customer'
        WHEN length(ssn_digits) = 9 AND length(stored) = 9 AND ssn_digits <> stored THEN 'ssn_mismatch' END AS alert
FROM feed
    LEFT JOIN (SELECT id_do_cliente, regexp_replace(ssn, '[^0-9]', '', 'g') AS stored FROM prior_personal)
    ON customer_id = id_do_cliente
WHERE alert IS NOT NULL
