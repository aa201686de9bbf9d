SELECT line_id, download_date, file_name, line_text,
    CASE WHEN is_open THEN 'open_quote' WHEN len(fields) > len(names) THEN 'too_many_fields'
        ELSE 'too_few_fields' END AS reason,
    CASE WHEN NOT is_open THEN len(fields) END::INT AS n_fields,
    len(names)::INT AS n_expected
FROM csv_lines
WHERE NOT is_header AND line_text <> '' AND (is_open OR len(fields) <> len(names))
