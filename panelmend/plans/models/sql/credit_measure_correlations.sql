WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS line, renda_anual, taxa_de_juros, numero_de_emprestimos,
        atraso_na_data_de_vencimento, saldo_devedor, taxa_de_utilizacao_de_credito, tempo_de_uso_de_credito_em_meses,
        CASE pontuacao_de_credito WHEN 'Good' THEN 0 WHEN 'Standard' THEN 1 WHEN 'Poor' THEN 2 END
            AS pontuacao_de_credito
    FROM prior_banking
), measures AS (
    SELECT * FROM numbered UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE line)))
)
SELECT a.name AS measure_a, b.name AS measure_b, count(a.value + b.value) AS n_rows,
    nullif(corr(a.value, b.value), 'nan'::DOUBLE) AS correlation
FROM measures a JOIN measures b ON a.line = b.line AND a.name < b.name
GROUP BY ALL
