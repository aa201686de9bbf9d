SELECT src, row_no, salario_liquido_mensal, quantidade_de_mudancas_de_limite, numero_de_consultas_de_credito
FROM calendar_panel
