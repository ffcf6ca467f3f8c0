WITH keyed (table_name, key_1, key_2, content) AS (
    SELECT 'raw_brands', brand_id, NULL::BIGINT, to_json(t) FROM raw_brands t
    UNION ALL SELECT 'raw_categories', category_id, NULL, to_json(t) FROM raw_categories t
    UNION ALL SELECT 'raw_customers', customer_id, NULL, to_json(t) FROM raw_customers t
    UNION ALL SELECT 'raw_stores', store_id, NULL, to_json(t) FROM raw_stores t
    UNION ALL SELECT 'raw_staffs', staff_id, NULL, to_json(t) FROM raw_staffs t
    UNION ALL SELECT 'raw_products', products_id, NULL, to_json(t) FROM raw_products t
    UNION ALL SELECT 'raw_orders', order_id, NULL, to_json(t) FROM raw_orders t
    UNION ALL SELECT 'raw_stocks', store_id, product_id, to_json(t) FROM raw_stocks t
              WHERE product_id IS NOT NULL
    UNION ALL SELECT 'raw_order_items', order_id, item_id, to_json(t) FROM raw_order_items t
              WHERE item_id IS NOT NULL
)
SELECT table_name, key_1, key_2, count(*) AS copies, count(DISTINCT content) AS versions
FROM keyed
WHERE key_1 IS NOT NULL
GROUP BY ALL
HAVING copies > 1
