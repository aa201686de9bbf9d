WITH versions AS (
    SELECT src AS origin, row_no AS origin_no, * EXCLUDE (src, row_no, month_no, history) FROM records
    UNION ALL BY NAME
    SELECT DISTINCT 'update' AS origin, update_id AS origin_no, * EXCLUDE (update_id, received_at) FROM credit_updates
)
SELECT * EXCLUDE changed_at
FROM versions
QUALIFY id IS NULL OR row_number() OVER (
    PARTITION BY id ORDER BY origin = 'update' DESC, origin = 'train' DESC, changed_at DESC NULLS LAST, origin_no DESC
) = 1
