SELECT store_id, category_id, count(*) AS positions,
       count(*) FILTER (on_hand <= 0) AS empty_positions,
       coalesce(sum(on_hand) FILTER (on_hand > 0), 0)::BIGINT AS units,
       coalesce(sum(on_hand) FILTER (on_hand > 0 AND price IS NULL), 0)::BIGINT AS unpriced_units,
       coalesce(sum(on_hand * price) FILTER (on_hand > 0), 0)::DOUBLE AS stock_value
FROM positions
LEFT JOIN (
    SELECT products_id AS product_id, max(list_price) AS price, min(category_id) AS category_id
    FROM clean_products
    GROUP BY ALL
) USING (product_id)
GROUP BY ALL
