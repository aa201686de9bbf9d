WITH fields AS (
    SELECT 'dados_pessoais' AS table_name, *
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM prior_personal) UNPIVOT (field FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dados_bancarios', *
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM prior_banking) UNPIVOT (field FOR column_name IN (COLUMNS(*)))
), headers AS (
    SELECT 'dados_pessoais' AS table_name, column_name, column_type, row_number() OVER () AS column_no
    FROM (DESCRIBE prior_personal)
    UNION ALL
    SELECT 'dados_bancarios', column_name, column_type, row_number() OVER () FROM (DESCRIBE prior_banking)
)
SELECT table_name, column_name, column_no::INT AS column_no, count(field) AS n_rows,
    count(*) FILTER (field = '') AS n_missing,
    count(DISTINCT CASE WHEN column_type = 'DOUBLE' AND field = '-0.0' THEN '0.0' ELSE nullif(field, '') END)
        AS n_distinct,
    CASE WHEN column_type = 'VARCHAR' THEN coalesce(sum(length(field)), 0) END::BIGINT AS n_chars
FROM headers LEFT JOIN fields USING (table_name, column_name)
GROUP BY table_name, column_name, column_no, column_type
