-- Every downloaded line split into unquoted fields, beside the lower-cased names of its file's header.
WITH split AS (
    SELECT *,
        NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*|),)*') AS is_open,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),'),
            lambda field: CASE WHEN field[1] = '"'
                THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)"', 1), '""', '"')
                    || regexp_replace(field[:-2], '^"(?:[^"]|"")*"', '')
                ELSE field[:-2] END) AS fields
    FROM landing_lines
)
SELECT *,
    line_id = min(line_id) OVER file AS is_header,
    list_transform(arg_min(fields, line_id) OVER file, lambda name: lower(name)) AS names
FROM split
WINDOW file AS (PARTITION BY download_date, file_name)
