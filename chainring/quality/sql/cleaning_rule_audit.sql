WITH audits (table_name, input_rows, kept_rows, failures) AS (
    SELECT 'brands', count(*), (SELECT count(*) FROM clean_brands), MAP {
        'brand_id_missing': count(*) - count(brand_id),
        'brand_name_missing': count(*) - count(nullif(brand_name, ''))
    } FROM raw_brands
    UNION ALL
    SELECT 'categories', count(*), (SELECT count(*) FROM clean_categories), MAP {
        'category_id_missing': count(*) - count(category_id),
        'category_name_missing': count(*) - count(nullif(category_name, ''))
    } FROM raw_categories
    UNION ALL
    SELECT 'customers', count(*), (SELECT count(*) FROM clean_customers), MAP {
        'customer_id_missing': count(*) - count(customer_id),
        'first_name_missing': count(*) - count(nullif(first_name, '')),
        'email_missing': count(*) - count(nullif(email, '')),
        'city_missing': count(*) - count(nullif(city, '')),
        'state_missing': count(*) - count(nullif(state, '')),
        'zip_code_missing': count(*) - count(zip_code)
    } FROM typed_customers
    UNION ALL
    SELECT 'stores', count(*), (SELECT count(*) FROM clean_stores), MAP {
        'store_id_missing': count(*) - count(store_id),
        'store_name_missing': count(*) - count(nullif(store_name, '')),
        'city_missing': count(*) - count(nullif(city, '')),
        'state_missing': count(*) - count(nullif(state, ''))
    } FROM raw_stores
    UNION ALL
    SELECT 'staffs', count(*), (SELECT count(*) FROM clean_staffs), MAP {
        'staff_id_missing': count(*) - count(staff_id),
        'first_name_missing': count(*) - count(nullif(first_name, '')),
        'active_missing': count(*) - count(active),
        'store_id_missing': count(*) - count(store_id),
        'not_active': count(*) FILTER (active <> 1)
    } FROM raw_staffs
    UNION ALL
    SELECT 'products', count(*), (SELECT count(*) FROM clean_products), MAP {
        'products_id_missing': count(*) - count(products_id),
        'product_name_missing': count(*) - count(nullif(product_name, '')),
        'list_price_missing': count(*) - count(list_price),
        'list_price_negative': count(*) FILTER (list_price < 0)
    } FROM raw_products
    UNION ALL
    SELECT 'stocks', count(*), (SELECT count(*) FROM clean_stocks), MAP {
        'store_id_missing': count(*) - count(store_id),
        'product_id_missing': count(*) - count(product_id),
        'quantity_missing': count(*) - count(quantity)
    } FROM raw_stocks
    UNION ALL
    SELECT 'orders', count(*), (SELECT count(*) FROM clean_orders), MAP {
        'order_id_missing': count(*) - count(order_id),
        'customer_id_missing': count(*) - count(customer_id),
        'shipped_date_missing': count(*) - count(shipped_date),
        'store_id_missing': count(*) - count(store_id)
    } FROM typed_orders
    UNION ALL
    SELECT 'order_items', count(*), (SELECT count(*) FROM clean_items), MAP {
        'order_id_missing': count(*) - count(order_id),
        'item_id_missing': count(*) - count(item_id),
        'product_id_missing': count(*) - count(product_id),
        'quantity_missing': count(*) - count(quantity),
        'list_price_missing': count(*) - count(list_price),
        'quantity_not_positive': count(*) FILTER (quantity <= 0),
        'list_price_not_positive': count(*) FILTER (list_price <= 0)
    } FROM raw_order_items
)
SELECT table_name, unnest(map_keys(failures)) AS rule, unnest(map_values(failures)) AS failed_rows,
       input_rows, kept_rows
FROM audits
