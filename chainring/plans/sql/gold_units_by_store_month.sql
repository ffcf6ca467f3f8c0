SELECT * FROM units_report ORDER BY total_venda_mes DESC, Loja
