SELECT id_do_cliente, median(valor_total_investido_mensalmente) AS valor_total_investido_mensalmente,
    median(valor_total_em_parcelas_mensais) AS valor_total_em_parcelas_mensais
FROM prior_banking
WHERE id_do_cliente IS NOT NULL
GROUP BY ALL
