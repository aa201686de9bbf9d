SELECT src, row_no, numero_de_cartoes_de_credito, valid_cards IS NULL AS was_repaired
FROM calendar_panel JOIN cells USING (src, row_no)
