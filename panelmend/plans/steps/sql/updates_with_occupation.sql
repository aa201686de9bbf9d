SELECT customer_id AS id_do_cliente, update_id, credit_score, idade, profissao
FROM credit_updates LEFT JOIN prior_personal p ON customer_id = p.id_do_cliente
