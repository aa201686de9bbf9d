SELECT src, row_no, comportamento_de_pagamento, behaviour_text IS NULL AS was_filled
FROM calendar_panel JOIN cells USING (src, row_no)
