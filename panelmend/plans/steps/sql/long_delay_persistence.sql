SELECT id_do_cliente, count(*) AS n_rows,
    count(*) FILTER (atraso_na_data_de_vencimento BETWEEN 30 AND 90) AS rows_in_range,
    count(DISTINCT month_no) FILTER (atraso_na_data_de_vencimento BETWEEN 30 AND 90) AS periods_in_range
FROM banking
WHERE id_do_cliente IS NOT NULL
GROUP BY id_do_cliente
HAVING rows_in_range > 0
