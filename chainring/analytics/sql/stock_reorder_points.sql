WITH daily AS (
    SELECT store_id, product_id, order_date, sum(quantity) AS units
    FROM sales
    WHERE order_date BETWEEN '2024-10-03' AND '2024-12-31'
    GROUP BY ALL
),
padded AS (
    SELECT store_id, product_id, list_resize(list(units::DOUBLE), 90, 0) AS all_days
    FROM daily
    GROUP BY ALL
)
SELECT store_id, product_id, greatest(on_hand, 0) AS available, list_avg(all_days) AS daily_units,
       7 * daily_units + 1.65 * sqrt(7) * list_stddev_pop(all_days) AS reorder_point,
       available < reorder_point AS needs_reorder
FROM padded LEFT JOIN positions USING (store_id, product_id)
