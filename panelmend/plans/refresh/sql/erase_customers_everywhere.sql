WITH customers AS (
    SELECT customer_id, customer_id IS NOT NULL AND NOT bool_or(src = 'test') AS erased, count(*) AS n_rows,
        count(*) + (customer_id IS NOT NULL)::BIGINT AS n_with_personal
    FROM landed_customers
    GROUP BY customer_id
)
SELECT customer_id AS id_do_cliente, erased, if(erased, 0, n_rows) AS n_raw, n_raw AS n_bronze,
    if(erased, 0, n_with_personal) AS n_silver, n_silver AS n_published,
    if(erased, 2 * (n_rows + n_with_personal), 0) AS n_removed
FROM customers
