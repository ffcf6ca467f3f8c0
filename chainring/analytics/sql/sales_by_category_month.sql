SELECT category_name AS Categoria, year(order_date)::INTEGER AS year,
       month(order_date)::INTEGER AS month, sum(per_unit)::DOUBLE AS total_sales
FROM sales
JOIN clean_products ON products_id = product_id
JOIN clean_categories USING (category_id)
GROUP BY ALL
