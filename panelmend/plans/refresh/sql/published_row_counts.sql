SELECT 'dados_pessoais' AS table_name, count(*) AS n_rows FROM prior_personal
UNION ALL
SELECT 'dados_bancarios', count(*) FROM prior_banking
