SELECT tipos_de_creditos, count(*) AS n_rows, count(DISTINCT id_do_cliente) AS n_entities,
    n_entities / nullif(sum(n_entities) OVER (), 0) AS entity_share
FROM prior_banking
GROUP BY tipos_de_creditos
