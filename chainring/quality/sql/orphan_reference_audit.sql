WITH pointers (reference, target, id) AS (
    SELECT 'order_items.order_id', 'orders', order_id FROM clean_items
    UNION ALL SELECT 'order_items.product_id', 'products', product_id FROM clean_items
    UNION ALL SELECT 'orders.customer_id', 'customers', customer_id FROM clean_orders
    UNION ALL SELECT 'orders.store_id', 'stores', store_id FROM clean_orders
    UNION ALL SELECT 'orders.staff_id', 'staffs', staff_id FROM clean_orders
    UNION ALL SELECT 'products.brand_id', 'brands', brand_id FROM clean_products
    UNION ALL SELECT 'products.category_id', 'categories', category_id FROM clean_products
    UNION ALL SELECT 'stocks.store_id', 'stores', store_id FROM clean_stocks
    UNION ALL SELECT 'stocks.product_id', 'products', product_id FROM clean_stocks
    UNION ALL SELECT 'staffs.store_id', 'stores', store_id FROM clean_staffs
    UNION ALL SELECT 'staffs.manager_id', 'staffs', manager_id FROM clean_staffs
),
clean_ids (target, id) AS (
    SELECT 'orders', order_id FROM clean_orders
    UNION SELECT 'products', products_id FROM clean_products
    UNION SELECT 'customers', customer_id FROM clean_customers
    UNION SELECT 'stores', store_id FROM clean_stores
    UNION SELECT 'staffs', staff_id FROM clean_staffs
    UNION SELECT 'brands', brand_id FROM clean_brands
    UNION SELECT 'categories', category_id FROM clean_categories
),
raw_ids (target, id) AS (
    SELECT 'orders', order_id FROM raw_orders
    UNION SELECT 'products', products_id FROM raw_products
    UNION SELECT 'customers', customer_id FROM raw_customers
    UNION SELECT 'stores', store_id FROM raw_stores
    UNION SELECT 'staffs', staff_id FROM raw_staffs
    UNION SELECT 'brands', brand_id FROM raw_brands
    UNION SELECT 'categories', category_id FROM raw_categories
)
SELECT reference,
       count(p.target) - count(p.id) AS null_rows,
       count(c.id) AS matched_rows,
       count(r.id) - count(c.id) AS target_rejected_rows,
       count(p.id) - count(r.id) AS target_unknown_rows
FROM unnest([
    'order_items.order_id', 'order_items.product_id', 'orders.customer_id', 'orders.store_id',
    'orders.staff_id', 'products.brand_id', 'products.category_id', 'stocks.store_id',
    'stocks.product_id', 'staffs.store_id', 'staffs.manager_id'
]) audited (reference)
LEFT JOIN pointers p USING (reference)
LEFT JOIN clean_ids c ON c.target = p.target AND c.id = p.id
LEFT JOIN raw_ids r ON r.target = p.target AND r.id = p.id
GROUP BY ALL
