SELECT * FROM banking ORDER BY id_do_cliente NULLS LAST, month_no NULLS LAST, id NULLS LAST
