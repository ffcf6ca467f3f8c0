SELECT order_id, item_id, customer_id, store_id, staff_id, product_id, order_date, order_compet,
       quantity, per_line::DOUBLE AS line_value, store_name, product_name,
       brand_id, brand_name, category_id, category_name
FROM sales
LEFT JOIN (
    SELECT store_id, min(nullif(store_name, '')) AS store_name FROM raw_stores GROUP BY ALL
) USING (store_id)
LEFT JOIN (
    SELECT products_id AS product_id, min(nullif(product_name, '')) AS product_name,
           min(brand_id) AS brand_id, min(category_id) AS category_id
    FROM raw_products
    GROUP BY ALL
) USING (product_id)
LEFT JOIN (
    SELECT brand_id, min(nullif(brand_name, '')) AS brand_name FROM raw_brands GROUP BY ALL
) USING (brand_id)
LEFT JOIN (
    SELECT category_id, min(nullif(category_name, '')) AS category_name
    FROM raw_categories
    GROUP BY ALL
) USING (category_id)
