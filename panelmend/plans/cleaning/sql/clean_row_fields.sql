SELECT src, row_no, id, id_do_cliente, mes, atraso_na_data_de_vencimento, saldo_devedor,
    taxa_de_utilizacao_de_credito, pagamento_do_valor_minimo
FROM calendar_panel
