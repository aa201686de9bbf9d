SELECT comportamento_de_pagamento, count(*) FILTER (pontuacao_de_credito = 'Good') AS n_good,
    count(*) FILTER (pontuacao_de_credito = 'Standard') AS n_standard,
    count(*) FILTER (pontuacao_de_credito = 'Poor') AS n_poor,
    count(*) FILTER ((pontuacao_de_credito IN ('Good', 'Standard', 'Poor')) IS NOT TRUE) AS n_other,
    avg(pagamento_do_valor_minimo) FILTER (pagamento_do_valor_minimo IN (0, 1)) AS minimum_share
FROM prior_banking
GROUP BY ALL
