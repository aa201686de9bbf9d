SELECT src, row_no, row_number() OVER (ORDER BY src, row_no) AS row_position, id, customer_id AS id_do_cliente,
    month_name AS mes, full_name AS nome, age AS idade, ssn, occupation AS profissao, annual_income AS renda_anual,
    monthly_inhand_salary AS salario_liquido_mensal, num_bank_accounts AS numero_de_contas_bancarias,
    num_credit_card AS numero_de_cartoes_de_credito, interest_rate AS taxa_de_juros,
    num_of_loan AS numero_de_emprestimos, type_of_loan AS tipo_de_emprestimo,
    delay_from_due_date AS atraso_na_data_de_vencimento, num_of_delayed_payment AS numero_de_pagamentos_atrasados,
    changed_credit_limit AS quantidade_de_mudancas_de_limite, num_credit_inquiries AS numero_de_consultas_de_credito,
    credit_mix AS tipos_de_creditos, outstanding_debt AS saldo_devedor,
    credit_utilization_ratio AS taxa_de_utilizacao_de_credito, credit_history_age AS tempo_de_uso_de_credito_em_meses,
    payment_of_min_amount AS pagamento_do_valor_minimo, total_emi_per_month AS valor_total_em_parcelas_mensais,
    amount_invested_monthly AS valor_total_investido_mensalmente, payment_behaviour AS comportamento_de_pagamento,
    monthly_balance AS saldo_mensal, credit_score AS pontuacao_de_credito
FROM records
