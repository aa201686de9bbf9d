SELECT id, update_id, * EXCLUDE (id, update_id, changed_at, received_at)
FROM credit_updates
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
