SELECT count(p.id_do_cliente) AS n_registered, count(b.id_do_cliente) AS n_with_records,
    count(*) FILTER (p.id_do_cliente = b.id_do_cliente) AS n_in_both, count(*) AS n_in_either
FROM prior_personal p
    FULL JOIN (SELECT DISTINCT id_do_cliente FROM prior_banking WHERE id_do_cliente IS NOT NULL) b
    ON p.id_do_cliente = b.id_do_cliente
