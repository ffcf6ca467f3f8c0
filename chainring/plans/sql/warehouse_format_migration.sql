-- Columns are found in the rows, so this holds for tables that have at least one.
WITH stored_orders AS (
    SELECT * REPLACE (shipped_date AS required_date) FROM clean_orders
),
stored_items AS (
    SELECT *, discount::DOUBLE / list_price::DOUBLE * 100 AS discount_percentage FROM clean_items
),
stored (table_name, content) AS (
    SELECT 'brands', to_json(t) FROM clean_brands t
    UNION ALL SELECT 'categories', to_json(t) FROM clean_categories t
    UNION ALL SELECT 'customers', to_json(t) FROM clean_customers t
    UNION ALL SELECT 'stores', to_json(t) FROM clean_stores t
    UNION ALL SELECT 'staffs', to_json(t) FROM clean_staffs t
    UNION ALL SELECT 'products', to_json(t) FROM clean_products t
    UNION ALL SELECT 'stocks', to_json(t) FROM clean_stocks t
    UNION ALL SELECT 'orders', to_json(t) FROM stored_orders t
    UNION ALL SELECT 'order_items', to_json(t) FROM stored_items t
    UNION ALL SELECT 'totalVendasLoja', to_json(t) FROM location_report t
    UNION ALL SELECT 'vendaMesAnoCategoria', to_json(t) FROM category_report t
    UNION ALL SELECT 'vendasMesVendedor', to_json(t) FROM staff_report t
    UNION ALL SELECT 'vendasMesLoja', to_json(t) FROM units_report t
),
cells AS (
    SELECT table_name, column_name, content ->> column_name AS cell,
           json_type(content -> column_name) AS kind
    FROM (SELECT *, unnest(json_keys(content)) AS column_name FROM stored)
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       fsum(CASE WHEN ends_with(column_name, '_date') THEN cell::DATE - DATE '1970-01-01'
                 WHEN kind = 'VARCHAR' THEN length(cell)
                 ELSE cell::DOUBLE END) AS control_total
FROM cells
GROUP BY ALL
