WITH personal_rows AS (
    SELECT (idade BETWEEN 0 AND 56) IS NOT TRUE AS age_range,
        (id_do_cliente IN (SELECT id_do_cliente FROM prior_banking)) IS NOT TRUE AS has_records
    FROM prior_personal
), banking_rows AS (
    SELECT (id_do_cliente IN (SELECT id_do_cliente FROM prior_personal)) IS NOT TRUE AS known_customer,
        month_no IS NULL AS known_month,
        (numero_de_cartoes_de_credito BETWEEN 0 AND 10) IS NOT TRUE AS card_range,
        (numero_de_pagamentos_atrasados BETWEEN 0 AND 28) IS NOT TRUE AS late_range,
        (atraso_na_data_de_vencimento < 0) IS TRUE AS delay_not_negative,
        (numero_de_emprestimos = 0) IS TRUE
            AND (tipo_de_emprestimo = 'No Loan' AND valor_total_em_parcelas_mensais = 0) IS NOT TRUE AS no_loan_rule,
        id_do_cliente IS NOT NULL AND mes IS NOT NULL
            AND row_number() OVER (PARTITION BY id_do_cliente, mes) > 1 AS one_row_per_month
    FROM banking
)
SELECT check_name, count(*) AS n_checked, count(*) FILTER (failed) AS n_failed, NOT bool_or(failed) AS passed
FROM (
    SELECT * FROM personal_rows UNPIVOT (failed FOR check_name IN (COLUMNS(*)))
    UNION ALL
    SELECT * FROM banking_rows UNPIVOT (failed FOR check_name IN (COLUMNS(*)))
)
GROUP BY ALL
