WITH fitted AS (
    SELECT count(*) AS n,
        CASE WHEN count(DISTINCT renda_anual) > 1 THEN regr_slope(salario_liquido_mensal, renda_anual) END AS slope,
        regr_intercept(salario_liquido_mensal, renda_anual) AS intercept
    FROM prior_banking
    WHERE renda_anual IS NOT NULL AND salario_liquido_mensal IS NOT NULL
)
SELECT id_do_cliente, renda_anual, count(*) AS n_rows, (SELECT n FROM fitted) AS n_fitted,
    (SELECT slope FROM fitted) AS slope,
    (SELECT slope FROM fitted) * renda_anual + (SELECT intercept FROM fitted) AS estimated_salary
FROM prior_banking
WHERE salario_liquido_mensal IS NULL AND id_do_cliente IS NOT NULL AND renda_anual IS NOT NULL
GROUP BY id_do_cliente, renda_anual
