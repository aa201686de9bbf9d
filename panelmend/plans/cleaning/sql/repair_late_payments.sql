SELECT src, row_no, numero_de_pagamentos_atrasados FROM calendar_panel
