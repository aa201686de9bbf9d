SELECT count(*) AS n_rows, count(DISTINCT customer_id) AS n_entities FROM records
