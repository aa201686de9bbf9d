SELECT CASE grouping(profissao, age_band) WHEN 0 THEN 'both' WHEN 1 THEN 'occupation' WHEN 2 THEN 'age'
        ELSE 'total' END AS grain,
    profissao, age_band, count(*) AS n_rows, count(DISTINCT id_do_cliente) AS n_customers,
    count(DISTINCT id_do_cliente) FILTER (pontuacao_de_credito = 'Poor') AS n_poor_customers,
    avg(renda_anual) AS mean_income
FROM prior_banking
    JOIN (SELECT *, CASE WHEN idade > 0 THEN idade // 10 * 10 END AS age_band FROM prior_personal) USING (id_do_cliente)
GROUP BY CUBE (profissao, age_band)
HAVING count(*) > 0
