WITH tables (table_name, fields) AS (
    SELECT 'raw_brands', to_json(t) FROM raw_brands t
    UNION ALL SELECT 'raw_categories', to_json(t) FROM raw_categories t
    UNION ALL SELECT 'raw_customers', to_json(t) FROM raw_customers t
    UNION ALL SELECT 'raw_stores', to_json(t) FROM raw_stores t
    UNION ALL SELECT 'raw_staffs', to_json(t) FROM raw_staffs t
    UNION ALL SELECT 'raw_products', to_json(t) FROM raw_products t
    UNION ALL SELECT 'raw_stocks', to_json(t) FROM raw_stocks t
    UNION ALL SELECT 'raw_orders', to_json(t) FROM raw_orders t
    UNION ALL SELECT 'raw_order_items', to_json(t) FROM raw_order_items t
),
cells AS (
    SELECT table_name, column_name, json_extract_string(fields, column_name) AS cell,
           json_type(fields, column_name) = 'VARCHAR' AS is_text
    FROM (SELECT *, unnest(json_keys(fields)) AS column_name FROM tables)
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       min(try_cast(cell AS DOUBLE)) FILTER (NOT is_text) AS min_number,
       max(try_cast(cell AS DOUBLE)) FILTER (NOT is_text) AS max_number,
       min(cell) FILTER (is_text) AS min_text,
       max(cell) FILTER (is_text) AS max_text
FROM cells
GROUP BY ALL
