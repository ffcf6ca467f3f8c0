SELECT * REPLACE (list_price::DOUBLE AS list_price, discount::DOUBLE AS discount),
       concat_ws(
           ',',
           CASE WHEN order_id IS NULL THEN 'order_id_missing' END,
           CASE WHEN item_id IS NULL THEN 'item_id_missing' END,
           CASE WHEN product_id IS NULL THEN 'product_id_missing' END,
           CASE WHEN quantity IS NULL THEN 'quantity_missing' END,
           CASE WHEN list_price IS NULL THEN 'list_price_missing' END,
           CASE WHEN quantity <= 0 THEN 'quantity_not_positive' END,
           CASE WHEN list_price <= 0 THEN 'list_price_not_positive' END
       ) AS reasons
FROM raw_order_items
WHERE reasons <> ''
