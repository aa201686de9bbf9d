SELECT src, row_no, renda_anual, numero_de_contas_bancarias, taxa_de_juros, tipos_de_creditos, pontuacao_de_credito
FROM calendar_panel
