SELECT product_id, product_name, sum(quantity)::BIGINT AS units,
       count(DISTINCT order_id) AS order_count, sum(per_unit)::DOUBLE AS revenue
FROM sales JOIN clean_products ON products_id = product_id
GROUP BY ALL
