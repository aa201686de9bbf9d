-- The panel cleaned in file order: the calendar panel with six columns replaced.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY history ORDER BY src, row_no) AS x FROM cells
), forward AS (
    SELECT src, row_no, history, instalment, x,
        last_value(salary IGNORE NULLS) OVER up_to AS f_salary,
        last_value(limit_change IGNORE NULLS) OVER up_to AS f_limit,
        last_value(inquiries IGNORE NULLS) OVER up_to AS f_inquiries,
        last_value(n_num_of_delayed_payment IGNORE NULLS) OVER up_to AS f_late,
        last_value(history_months IGNORE NULLS) OVER up_to AS y0,
        first_value(history_months IGNORE NULLS) OVER onward AS y1,
        max(x) FILTER (history_months IS NOT NULL) OVER up_to AS x0,
        min(x) FILTER (history_months IS NOT NULL) OVER onward AS x1
    FROM numbered
    WINDOW up_to AS (PARTITION BY history ORDER BY x ROWS UNBOUNDED PRECEDING),
        onward AS (PARTITION BY history ORDER BY x ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), backward AS (
    SELECT *,
        first_value(f_salary IGNORE NULLS) OVER rest AS b_salary,
        first_value(f_limit IGNORE NULLS) OVER rest AS b_limit,
        first_value(f_inquiries IGNORE NULLS) OVER rest AS b_inquiries,
        first_value(f_late IGNORE NULLS) OVER rest AS b_late
    FROM forward
    WINDOW rest AS (ORDER BY src, row_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT calendar_panel.* REPLACE (
    b_salary AS salario_liquido_mensal,
    b_limit AS quantidade_de_mudancas_de_limite,
    b_inquiries AS numero_de_consultas_de_credito,
    round_even(CASE WHEN b_late <= 28 THEN b_late
        ELSE coalesce(median(b_late) FILTER (b_late <= 28) OVER (PARTITION BY history), 0) END, 0)::BIGINT
        AS numero_de_pagamentos_atrasados,
    CASE WHEN x0 < x1 THEN round_even((y1::DOUBLE - y0) / (x1 - x0) * (x - x0) + y0, 0)::BIGINT
        ELSE coalesce(y0, y1) END AS tempo_de_uso_de_credito_em_meses,
    CASE WHEN numero_de_emprestimos = 0 THEN 0 ELSE coalesce(instalment, 0) END AS valor_total_em_parcelas_mensais
)
FROM calendar_panel JOIN backward USING (src, row_no)
