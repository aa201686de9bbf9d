SELECT src, row_no, numero_de_emprestimos, tipo_de_emprestimo, valor_total_em_parcelas_mensais FROM calendar_panel
