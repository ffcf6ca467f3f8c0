WITH dates AS (
    UNPIVOT (SELECT order_date, required_date, shipped_date FROM raw_orders)
    ON order_date, required_date, shipped_date INTO NAME column_name VALUE text
),
zip_codes (table_name, text) AS (
    SELECT 'customers', zip_code FROM raw_customers
    UNION ALL
    SELECT 'stores', zip_code FROM raw_stores
),
unparsed (table_name, column_name, text) AS (
    SELECT 'orders', column_name, text FROM dates LEFT JOIN days USING (text) WHERE day IS NULL
    UNION ALL
    SELECT table_name, 'zip_code', text FROM zip_codes
    WHERE text IS NOT NULL AND try_cast(regexp_extract(text, '^[+-]?\d+$') AS INTEGER) IS NULL
)
SELECT table_name, column_name,
       regexp_replace(regexp_replace(text, '[0-9]', '9', 'g'), '\pL+', 'a', 'g') AS shape,
       count(*) AS cells, min(text) AS example
FROM unparsed
GROUP BY ALL
