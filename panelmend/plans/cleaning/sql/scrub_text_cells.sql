SELECT src, row_no, name_text AS nome, ssn_digits AS ssn, occupation_text AS profissao,
    mix_text AS tipos_de_creditos, behaviour_text AS comportamento_de_pagamento
FROM cells
