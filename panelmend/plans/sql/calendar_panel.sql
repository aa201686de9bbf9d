-- The panel cleaned in calendar order.
WITH carried AS (
    SELECT *,
        coalesce(last_value(salary IGNORE NULLS) OVER up_to, first_value(salary IGNORE NULLS) OVER onward) AS c_salary,
        coalesce(last_value(limit_change IGNORE NULLS) OVER up_to,
            first_value(limit_change IGNORE NULLS) OVER onward) AS c_limit,
        coalesce(last_value(inquiries IGNORE NULLS) OVER up_to,
            first_value(inquiries IGNORE NULLS) OVER onward) AS c_inquiries,
        coalesce(last_value(n_num_of_delayed_payment IGNORE NULLS) OVER up_to,
            first_value(n_num_of_delayed_payment IGNORE NULLS) OVER onward) AS c_late,
        coalesce(last_value(valid_age IGNORE NULLS) OVER up_to,
            first_value(valid_age IGNORE NULLS) OVER onward) AS c_age,
        last_value(history_months IGNORE NULLS) OVER up_to AS y0,
        first_value(history_months IGNORE NULLS) OVER onward AS y1,
        max(step) FILTER (history_months IS NOT NULL) OVER up_to AS x0,
        min(step) FILTER (history_months IS NOT NULL) OVER onward AS x1
    FROM cells
    WINDOW up_to AS (PARTITION BY history ORDER BY step ROWS UNBOUNDED PRECEDING),
        onward AS (PARTITION BY history ORDER BY step ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT src, row_no, id,
    customer_id AS id_do_cliente,
    CASE WHEN month_no IS NOT NULL THEN month_name END AS mes,
    usual_name AS nome,
    coalesce(c_age, 0) AS idade,
    usual_ssn AS ssn,
    usual_occupation AS profissao,
    usual_income AS renda_anual,
    c_salary AS salario_liquido_mensal,
    usual_accounts AS numero_de_contas_bancarias,
    round_even(coalesce(valid_cards, median(valid_cards) OVER whole, 0), 0)::BIGINT AS numero_de_cartoes_de_credito,
    usual_rate AS taxa_de_juros,
    usual_loans AS numero_de_emprestimos,
    CASE WHEN usual_loans = 0 THEN 'No Loan' ELSE type_of_loan END AS tipo_de_emprestimo,
    CASE WHEN delay < 0 THEN 0 ELSE delay END AS atraso_na_data_de_vencimento,
    round_even(CASE WHEN c_late <= 28 THEN c_late
        ELSE coalesce(median(c_late) FILTER (c_late <= 28) OVER whole, 0) END, 0)::BIGINT
        AS numero_de_pagamentos_atrasados,
    c_limit AS quantidade_de_mudancas_de_limite,
    c_inquiries AS numero_de_consultas_de_credito,
    CASE WHEN usual_mix = '' THEN 'Not Specific' ELSE usual_mix END AS tipos_de_creditos,
    debt AS saldo_devedor,
    utilisation AS taxa_de_utilizacao_de_credito,
    CASE WHEN x0 < x1 THEN round_even((y1::DOUBLE - y0) / (x1 - x0) * (step - x0) + y0, 0)::BIGINT
        ELSE coalesce(y0, y1) END AS tempo_de_uso_de_credito_em_meses,
    minimum_code AS pagamento_do_valor_minimo,
    CASE WHEN usual_loans = 0 THEN 0
        ELSE coalesce(nullif(instalment, 0), median(nullif(instalment, 0)) OVER whole, 0) END
        AS valor_total_em_parcelas_mensais,
    coalesce(invested, median(invested) OVER whole, 0) AS valor_total_investido_mensalmente,
    coalesce(behaviour_text, usual_behaviour, 'Low_spent_Small_value_payments') AS comportamento_de_pagamento,
    coalesce(balance, median(balance) OVER whole, 0) AS saldo_mensal,
    usual_score AS pontuacao_de_credito
FROM carried JOIN modes USING (history)
WINDOW whole AS (PARTITION BY history)
