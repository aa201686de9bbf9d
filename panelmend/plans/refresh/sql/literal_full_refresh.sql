SELECT unnest(['panel', 'dados_pessoais', 'dados_bancarios']) AS table_name,
    unnest([count(*), count(DISTINCT customer_id), count(*)]) AS n_rows
FROM landed_customers
