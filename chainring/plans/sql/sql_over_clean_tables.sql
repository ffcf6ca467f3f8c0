SELECT state, brand_name, sum(quantity)::BIGINT AS units, count(DISTINCT customer_id) AS customers,
       sum(per_unit)::DOUBLE AS revenue
FROM sales
JOIN clean_customers USING (customer_id)
JOIN clean_products ON products_id = product_id
JOIN clean_brands USING (brand_id)
GROUP BY ALL
