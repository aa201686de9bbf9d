WITH items AS (
    SELECT line, id_do_cliente, pontuacao_de_credito,
        trim(regexp_replace(trim(unnest(string_split(tipo_de_emprestimo, ',')), ' '), '^and ', ''), ' ') AS loan_type
    FROM (SELECT *, row_number() OVER () AS line FROM prior_banking)
)
SELECT loan_type, pontuacao_de_credito, count(*) AS n_mentions, count(DISTINCT line) AS n_rows,
    count(DISTINCT id_do_cliente) AS n_customers
FROM items
WHERE loan_type NOT IN ('', 'No Loan')
GROUP BY ALL
