SELECT pontuacao_de_credito,
    (row_number() OVER (PARTITION BY pontuacao_de_credito ORDER BY max(saldo_devedor) DESC, id_do_cliente))::INT
        AS place,
    id_do_cliente, max(saldo_devedor) AS peak_debt, profissao
FROM prior_banking LEFT JOIN prior_personal USING (id_do_cliente)
WHERE id_do_cliente IS NOT NULL AND saldo_devedor IS NOT NULL
GROUP BY pontuacao_de_credito, id_do_cliente, profissao
QUALIFY place <= 100
