SELECT src, row_no, idade, valid_age IS NULL AS was_repaired FROM calendar_panel JOIN cells USING (src, row_no)
