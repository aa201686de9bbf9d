-- The update feed under the panel's column names.
SELECT *
FROM credit_updates AS renamed(update_id, changed_at, received_at, id, id_do_cliente, mes, nome, idade, ssn, profissao,
    renda_anual, salario_liquido_mensal, numero_de_contas_bancarias, numero_de_cartoes_de_credito, taxa_de_juros,
    numero_de_emprestimos, tipo_de_emprestimo, atraso_na_data_de_vencimento, numero_de_pagamentos_atrasados,
    quantidade_de_mudancas_de_limite, numero_de_consultas_de_credito, tipos_de_creditos, saldo_devedor,
    taxa_de_utilizacao_de_credito, tempo_de_uso_de_credito_em_meses, pagamento_do_valor_minimo,
    valor_total_em_parcelas_mensais, valor_total_investido_mensalmente, comportamento_de_pagamento, saldo_mensal,
    pontuacao_de_credito)
