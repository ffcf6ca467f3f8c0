SELECT * FROM staff_report ORDER BY ano_mes_venda NULLS FIRST
