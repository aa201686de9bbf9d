WITH flags AS (
    SELECT c.id_do_cliente,
        c.salario_liquido_mensal IS DISTINCT FROM l.salario_liquido_mensal AS salario_liquido_mensal,
        c.numero_de_pagamentos_atrasados IS DISTINCT FROM l.numero_de_pagamentos_atrasados
            AS numero_de_pagamentos_atrasados,
        c.quantidade_de_mudancas_de_limite IS DISTINCT FROM l.quantidade_de_mudancas_de_limite
            AS quantidade_de_mudancas_de_limite,
        c.numero_de_consultas_de_credito IS DISTINCT FROM l.numero_de_consultas_de_credito
            AS numero_de_consultas_de_credito,
        c.tempo_de_uso_de_credito_em_meses IS DISTINCT FROM l.tempo_de_uso_de_credito_em_meses
            AS tempo_de_uso_de_credito_em_meses,
        c.valor_total_em_parcelas_mensais IS DISTINCT FROM l.valor_total_em_parcelas_mensais
            AS valor_total_em_parcelas_mensais
    FROM calendar_panel c JOIN literal_panel l USING (src, row_no)
)
SELECT column_name, count(*) AS n_rows, count(*) FILTER (differs) AS n_different,
    count(DISTINCT id_do_cliente) FILTER (differs) AS n_customers
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE id_do_cliente) INTO NAME column_name VALUE differs)
GROUP BY ALL
