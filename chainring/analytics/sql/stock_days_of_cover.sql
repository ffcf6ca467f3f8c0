SELECT store_id, product_id, coalesce(on_hand, 0) AS on_hand, coalesce(recent, 0) AS units_90d,
       greatest(on_hand, 0) * 90 / recent AS days_of_cover, last_sold
FROM positions
FULL JOIN (
    SELECT store_id, product_id, max(order_date) AS last_sold,
           (sum(quantity) FILTER (order_date BETWEEN '2024-10-03' AND '2024-12-31'))::BIGINT
               AS recent
    FROM sales
    GROUP BY ALL
) USING (store_id, product_id)
WHERE positions.on_hand IS NOT NULL OR recent IS NOT NULL
