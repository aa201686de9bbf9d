SELECT src, row_no, name_text AS full_name FROM cells
