SELECT nullif(id_do_cliente, '') AS id_do_cliente, nullif(nome, '') AS nome, idade, nullif(ssn, '') AS ssn,
    nullif(profissao, '') AS profissao
FROM prior_personal
