days AS (
    SELECT DISTINCT text, try_cast(text AS DATE) AS day
    FROM (
        SELECT unnest([order_date, required_date, shipped_date]) AS text FROM raw_orders
        UNION ALL
        SELECT unnest([order_date, required_date, shipped_date]) FROM order_feed
    )
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001'
),
typed_orders AS (
    SELECT r.* REPLACE (o.day AS order_date, q.day AS required_date, s.day AS shipped_date)
    FROM raw_orders r
    LEFT JOIN days o ON o.text = r.order_date
    LEFT JOIN days q ON q.text = r.required_date
    LEFT JOIN days s ON s.text = r.shipped_date
),
records AS (
    SELECT DISTINCT r.* REPLACE (o.day AS order_date, q.day AS required_date, s.day AS shipped_date)
    FROM order_feed r
    LEFT JOIN days o ON o.text = r.order_date
    LEFT JOIN days q ON q.text = r.required_date
    LEFT JOIN days s ON s.text = r.shipped_date
),
newest_records AS (
    SELECT * FROM records
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
),
clean_orders AS (
    SELECT *,
           (shipped_date - order_date)::INTEGER AS delivery_span,
           strftime(order_date, '%Y/%m') AS order_compet
    FROM typed_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
      AND store_id IS NOT NULL AND shipped_date IS NOT NULL
),
clean_items AS (
    SELECT * FROM raw_order_items
    WHERE order_id IS NOT NULL AND item_id IS NOT NULL AND product_id IS NOT NULL
      AND quantity > 0 AND list_price > 0
),
clean_brands AS (
    SELECT * FROM raw_brands WHERE brand_id IS NOT NULL AND brand_name <> ''
),
clean_categories AS (
    SELECT * FROM raw_categories WHERE category_id IS NOT NULL AND category_name <> ''
),
typed_customers AS (
    SELECT * REPLACE (
        nullif(last_name, '') AS last_name, nullif(phone, '') AS phone,
        nullif(street, '') AS street,
        try_cast(regexp_extract(zip_code, '^[+-]?\d+$') AS INTEGER) AS zip_code
    )
    FROM raw_customers
),
clean_customers AS (
    SELECT * FROM typed_customers
    WHERE customer_id IS NOT NULL AND zip_code IS NOT NULL
      AND first_name <> '' AND email <> '' AND city <> '' AND state <> ''
),
clean_stores AS (
    SELECT * REPLACE (
        nullif(phone, '') AS phone, nullif(email, '') AS email, nullif(street, '') AS street,
        try_cast(regexp_extract(zip_code, '^[+-]?\d+$') AS INTEGER) AS zip_code
    )
    FROM raw_stores
    WHERE store_id IS NOT NULL AND store_name <> '' AND city <> '' AND state <> ''
),
clean_staffs AS (
    SELECT * REPLACE (
        nullif(last_name, '') AS last_name, nullif(email, '') AS email, nullif(phone, '') AS phone
    )
    FROM raw_staffs
    WHERE staff_id IS NOT NULL AND first_name <> '' AND store_id IS NOT NULL AND active = 1
),
clean_products AS (
    SELECT * FROM raw_products
    WHERE products_id IS NOT NULL AND product_name <> '' AND list_price >= 0
),
clean_stocks AS (
    SELECT * FROM raw_stocks
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
),
positions AS (
    SELECT store_id, product_id, sum(quantity)::BIGINT AS on_hand FROM clean_stocks GROUP BY ALL
),
valued_items AS (
    SELECT *,
           quantity * list_price::DECIMAL(28, 4) AS gross,
           quantity * list_price::DECIMAL(28, 4) - discount AS per_line,
           quantity * (list_price::DECIMAL(27, 4) - discount) AS per_unit
    FROM clean_items
),
sales AS (
    SELECT * FROM clean_orders JOIN valued_items USING (order_id)
),
product_categories AS (
    SELECT products_id AS product_id, min(category_id) AS category_id
    FROM clean_products
    WHERE category_id IS NOT NULL
    GROUP BY ALL
),
category_sales AS (
    SELECT * FROM sales JOIN product_categories USING (product_id) WHERE order_date IS NOT NULL
),
basket_members AS (
    SELECT DISTINCT order_id, product_id FROM clean_items
),
contacts AS (
    SELECT * FROM (
        SELECT customer_id,
               translate(
                   trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
               ) AS contact
        FROM raw_customers
        WHERE contains(email, '@')
        UNION
        SELECT customer_id, regexp_replace(phone, '\D', '', 'g') AS contact
        FROM raw_customers
        WHERE len(contact) >= 7
    )
    WHERE customer_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY contact) <= 10
),
linked_accounts (customer_id, other) AS (
    SELECT customer_id, customer_id FROM raw_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT r.customer_id, b.customer_id
    FROM linked_accounts r
    JOIN contacts a ON a.customer_id = r.other
    JOIN contacts b ON b.contact = a.contact
),
location_report AS (
    SELECT city AS Cidade, state AS Estado, sum(per_line)::DOUBLE AS TotalVendas
    FROM sales JOIN clean_stores USING (store_id)
    GROUP BY ALL
),
category_report AS (
    SELECT category_name AS Categoria, year(order_date)::INTEGER AS year,
           sum(per_unit)::DOUBLE AS total_sales
    FROM sales
    JOIN clean_products ON products_id = product_id
    JOIN clean_categories USING (category_id)
    GROUP BY ALL
),
staff_report AS (
    SELECT sum(list_price)::DOUBLE / count(*) AS valor_media_venda, order_compet AS ano_mes_venda,
           staff_id AS vendedor_codigo, first_name AS Vendedor
    FROM sales JOIN clean_staffs USING (staff_id)
    GROUP BY ALL
),
units_report AS (
    SELECT sum(quantity)::BIGINT AS total_venda_mes, order_compet AS ano_mes_venda,
           store_id AS loja_codigo, store_name AS Loja
    FROM sales JOIN clean_stores USING (store_id)
    GROUP BY ALL
),
control_totals (layer, table_name, row_count, control_total) AS (
    SELECT 'silver', 'brands', count(*), NULL::DOUBLE FROM clean_brands
    UNION ALL SELECT 'silver', 'categories', count(*), NULL FROM clean_categories
    UNION ALL SELECT 'silver', 'customers', count(*), NULL FROM clean_customers
    UNION ALL SELECT 'silver', 'stores', count(*), NULL FROM clean_stores
    UNION ALL SELECT 'silver', 'staffs', count(*), NULL FROM clean_staffs
    UNION ALL SELECT 'silver', 'products', count(*), sum(list_price) FROM clean_products
    UNION ALL SELECT 'silver', 'stocks', count(*), sum(quantity) FROM clean_stocks
    UNION ALL SELECT 'silver', 'orders', count(*), sum(delivery_span) FROM clean_orders
    UNION ALL SELECT 'silver', 'order_items', count(*), sum(quantity) FROM clean_items
    UNION ALL SELECT 'gold', 'totalVendasLoja', count(*), sum(TotalVendas) FROM location_report
    UNION ALL SELECT 'gold', 'vendaMesAnoCategoria', count(*), sum(total_sales) FROM category_report
    UNION ALL SELECT 'gold', 'vendasMesVendedor', count(*), sum(valor_media_venda) FROM staff_report
    UNION ALL SELECT 'gold', 'vendasMesLoja', count(*), sum(total_venda_mes) FROM units_report
)
