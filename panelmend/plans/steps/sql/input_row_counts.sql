SELECT 'test' AS table_name, count(*) AS n_rows FROM credit_test
UNION ALL SELECT 'train', count(*) FROM credit_train
UNION ALL SELECT 'dados_pessoais', count(*) FROM prior_personal
UNION ALL SELECT 'dados_bancarios', count(*) FROM prior_banking
