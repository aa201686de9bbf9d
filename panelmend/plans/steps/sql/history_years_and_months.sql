SELECT src, row_no, years, months FROM cells
