SELECT * FROM category_report ORDER BY year NULLS FIRST, Categoria
