WITH reported AS (
    SELECT customer_id, arg_max(nullif(name_text, ''), recency) AS new_name, arg_max(valid_age, recency) AS new_age,
        arg_max(nullif(ssn_digits, ''), recency) AS new_ssn, arg_max(occupation_text, recency) AS new_occupation
    FROM feed
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(p.id_do_cliente, customer_id) AS id_do_cliente, coalesce(new_name, p.nome) AS nome,
    coalesce(new_age, p.idade, CASE WHEN p.id_do_cliente IS NULL THEN 0 END) AS idade,
    coalesce(new_ssn, p.ssn) AS ssn, coalesce(new_occupation, p.profissao) AS profissao,
    CASE WHEN p.id_do_cliente IS NULL THEN 'inserted'
        WHEN coalesce(new_name, p.nome) IS DISTINCT FROM p.nome OR coalesce(new_age, p.idade) IS DISTINCT FROM p.idade
            OR coalesce(new_ssn, p.ssn) IS DISTINCT FROM p.ssn
            OR coalesce(new_occupation, p.profissao) IS DISTINCT FROM p.profissao THEN 'updated'
        ELSE 'unchanged' END AS action
FROM prior_personal p FULL JOIN reported ON p.id_do_cliente = customer_id
