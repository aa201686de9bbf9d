SELECT id_do_cliente, count(*) AS n_rows,
    first(comportamento_de_pagamento ORDER BY votes DESC, comportamento_de_pagamento) AS comportamento_de_pagamento,
    max(votes) AS comportamento_de_pagamento_votes
FROM (
    SELECT *, count(comportamento_de_pagamento) OVER (PARTITION BY id_do_cliente, comportamento_de_pagamento) AS votes
    FROM prior_banking
)
WHERE id_do_cliente IS NOT NULL
GROUP BY id_do_cliente
