SELECT src, row_no,
    row_number() OVER (ORDER BY customer_id NULLS LAST, month_no NULLS LAST, src, row_no) AS row_position,
    customer_id AS id_do_cliente, CASE WHEN month_no IS NOT NULL THEN month_name END AS mes, month_no
FROM records
