SELECT src, row_no, history_months AS parsed_months, tempo_de_uso_de_credito_em_meses
FROM calendar_panel JOIN cells USING (src, row_no)
