WITH months AS (
    SELECT pontuacao_de_credito, month_no, count(*) AS n_rows, count(DISTINCT id_do_cliente) AS n_customers,
        sum(saldo_devedor) AS total_debt, avg(taxa_de_utilizacao_de_credito) AS mean_utilisation,
        avg(atraso_na_data_de_vencimento) AS mean_delay
    FROM banking
    WHERE month_no IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, this.total_debt / nullif(earlier.total_debt, 0) AS debt_ratio
FROM months this LEFT JOIN months earlier
    ON this.pontuacao_de_credito IS NOT DISTINCT FROM earlier.pontuacao_de_credito
    AND this.month_no = earlier.month_no + 1
