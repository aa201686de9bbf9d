WITH versions AS (
    SELECT download_date, fields[list_position(names, 'id')] AS record_id, names, fields
    FROM csv_lines
    WHERE NOT is_header AND NOT is_open AND len(fields) = len(names) AND record_id <> ''
    QUALIFY row_number() OVER (PARTITION BY download_date, record_id ORDER BY line_id DESC) = 1
), days AS (
    SELECT download_date AS day, lag(download_date) OVER (ORDER BY download_date) AS previous_date
    FROM (SELECT DISTINCT download_date FROM landing_lines)
    QUALIFY previous_date IS NOT NULL
), later AS (
    SELECT day, previous_date, record_id, names AS new_names, fields AS new_fields
    FROM days JOIN versions ON download_date = day
), earlier AS (
    SELECT day, previous_date, record_id, names AS old_names, fields AS old_fields
    FROM days JOIN versions ON download_date = previous_date
)
SELECT day AS download_date, record_id, previous_date,
    CASE WHEN old_names IS NULL THEN 'added' WHEN new_names IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    coalesce(list_sort(list_distinct(list_filter(new_names,
        lambda n: new_fields[list_position(new_names, n)] <> old_fields[list_position(old_names, n)]))), [])
        AS changed_columns
FROM later FULL JOIN earlier USING (day, previous_date, record_id)
WHERE change_kind <> 'changed' OR len(changed_columns) > 0
