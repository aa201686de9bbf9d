SELECT download_date, file_name, count(*) AS n_lines, count(*) FILTER (line_text = '') AS n_empty,
    count(*) FILTER (len(string_split(line_text, '"')) % 2 = 0) AS n_odd_quotes,
    sum(length(line_text))::BIGINT AS n_chars, arg_min(line_text, line_id) AS header
FROM landing_lines
GROUP BY ALL
