SELECT b.*, nome, idade, ssn, profissao, p.id_do_cliente IS NOT NULL AS has_profile
FROM prior_banking b LEFT JOIN prior_personal p ON b.id_do_cliente = p.id_do_cliente
