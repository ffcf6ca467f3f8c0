SELECT order_id, item_id, product_id, list_price::DOUBLE AS list_price,
       usual::DOUBLE AS median_price, if(list_price > usual, 'high', 'low') AS direction
FROM clean_items
JOIN (
    SELECT product_id, median(list_price::DECIMAL(24, 4)) AS usual FROM clean_items GROUP BY ALL
) USING (product_id)
WHERE list_price > 3 * usual OR 3 * list_price < usual
