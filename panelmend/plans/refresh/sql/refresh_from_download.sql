WITH newest AS (
    SELECT *, is_open OR len(fields) > len(names) AS is_rejected,
        fields[list_position(names, 'customer_id')] AS customer
    FROM csv_lines
    WHERE download_date = (SELECT max(download_date) FROM landing_lines)
), counts AS (
    SELECT count(*) FILTER (is_rejected) AS n_rejected, count(*) FILTER (NOT is_rejected) AS n_records,
        count(DISTINCT customer)
            FILTER (NOT is_rejected AND customer NOT IN (SELECT unnest(tokens) FROM missing_tokens)) AS n_customers
    FROM newest
    WHERE NOT is_header AND line_text <> ''
), extra AS (
    SELECT unnest(names) AS name FROM newest WHERE is_header
    EXCEPT
    SELECT CASE column_name WHEN 'month_name' THEN 'month' WHEN 'full_name' THEN 'name' ELSE column_name END
    FROM (DESCRIBE credit_train)
    WHERE column_name <> 'row_no'
)
SELECT 'panel' AS table_name, n_records AS n_rows,
    (SELECT coalesce(list(name ORDER BY name), []) FROM extra) AS extra_columns
FROM counts
UNION ALL SELECT 'rejected', n_rejected, [] FROM counts
UNION ALL SELECT 'dados_pessoais', n_customers, [] FROM counts
UNION ALL SELECT 'dados_bancarios', n_records, [] FROM counts
