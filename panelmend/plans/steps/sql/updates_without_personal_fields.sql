SELECT NULL::BIGINT AS update_id, COLUMNS(*)::VARCHAR FROM prior_banking WHERE false
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, received_at, nome, idade, ssn, profissao) FROM portuguese_updates
