SELECT pontuacao_de_credito, avg(renda_anual) AS row_mean FROM prior_banking GROUP BY ALL
