-- The readings of the updates, numbered from oldest to newest.
SELECT *, row_number() OVER (ORDER BY changed_at NULLS FIRST, update_id) AS recency
FROM readings
WHERE src = 'update'
