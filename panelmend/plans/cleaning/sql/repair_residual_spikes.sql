WITH numbered AS (
    SELECT id_do_cliente, id, mes, numero_de_consultas_de_credito AS inquiries,
        valor_total_em_parcelas_mensais AS instalment, valor_total_investido_mensalmente AS investment,
        coalesce('customer ' || id_do_cliente, 'row ' || row_number() OVER ()) AS history
    FROM prior_banking
), judged AS (
    SELECT *,
        coalesce(inquiries > 10 * greatest(1, median(inquiries::DOUBLE) OVER own), false) AS odd_inquiries,
        coalesce(instalment > 10 * greatest(1, median(instalment) OVER own), false) AS odd_instalment,
        coalesce(investment > 10 * greatest(1, median(investment) OVER own), false) AS odd_investment
    FROM numbered
    WINDOW own AS (PARTITION BY history)
)
SELECT id_do_cliente, id, mes,
    if(odd_inquiries, round_even(median(inquiries::DOUBLE) FILTER (NOT odd_inquiries) OVER own, 0)::BIGINT, inquiries)
        AS numero_de_consultas_de_credito,
    if(odd_instalment, median(instalment) FILTER (NOT odd_instalment) OVER own, instalment)
        AS valor_total_em_parcelas_mensais,
    if(odd_investment, median(investment) FILTER (NOT odd_investment) OVER own, investment)
        AS valor_total_investido_mensalmente,
    odd_inquiries::INTEGER + odd_instalment::INTEGER + odd_investment::INTEGER AS n_repaired
FROM judged
WINDOW own AS (PARTITION BY history)
