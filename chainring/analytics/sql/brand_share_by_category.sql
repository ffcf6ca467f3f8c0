SELECT category_id, brand_id, year,
       (SELECT min(brand_name) FROM clean_brands WHERE brand_id = b.brand_id) AS brand_name,
       total::DOUBLE AS revenue,
       total::DOUBLE / nullif(sum(total) OVER (PARTITION BY category_id, year), 0) AS revenue_share
FROM (
    SELECT category_id, brand_id, year(order_date)::INTEGER AS year, sum(per_unit) AS total
    FROM sales JOIN clean_products ON products_id = product_id
    WHERE discount IS NOT NULL
    GROUP BY ALL
) b
