SELECT src, row_no, nome, ssn, profissao FROM calendar_panel
