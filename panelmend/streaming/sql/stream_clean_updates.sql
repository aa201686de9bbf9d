SELECT update_id, customer_id AS id_do_cliente,
    CASE WHEN month_name IN (SELECT monthname(make_date(2000, m, 1)) FROM range(1, 13) AS calendar(m))
        THEN month_name END AS mes,
    valid_age AS idade, valid_late::BIGINT AS numero_de_pagamentos_atrasados,
    round_even(valid_cards, 0)::BIGINT AS numero_de_cartoes_de_credito, income AS renda_anual,
    minimum_code AS pagamento_do_valor_minimo
FROM feed
