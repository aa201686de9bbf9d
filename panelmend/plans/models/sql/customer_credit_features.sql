SELECT id_do_cliente, idade, profissao, count(b.id_do_cliente) AS n_rows, avg(renda_anual) AS mean_income,
    avg(saldo_devedor) AS mean_debt, avg(taxa_de_utilizacao_de_credito) AS mean_utilisation,
    max(atraso_na_data_de_vencimento) AS max_delay, median(saldo_mensal) AS median_balance,
    sum(valor_total_em_parcelas_mensais) FILTER (salario_liquido_mensal IS NOT NULL)
        / nullif(sum(salario_liquido_mensal) FILTER (valor_total_em_parcelas_mensais IS NOT NULL), 0)
        AS instalment_burden,
    first(saldo_devedor ORDER BY month_no DESC, saldo_devedor DESC)
        FILTER (month_no IS NOT NULL AND saldo_devedor IS NOT NULL) AS latest_debt
FROM prior_personal LEFT JOIN banking b USING (id_do_cliente)
GROUP BY ALL
