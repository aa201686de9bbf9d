SELECT src, row_no, valor_total_investido_mensalmente, saldo_mensal FROM calendar_panel
