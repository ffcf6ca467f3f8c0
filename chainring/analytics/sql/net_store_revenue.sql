WITH headers AS (
    SELECT * FROM clean_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY shipped_date, store_id) = 1
)
SELECT store_id,
       (SELECT min(store_name) FROM clean_stores WHERE store_id = h.store_id) AS store_name,
       count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units,
       sum(coalesce(per_line, gross))::DOUBLE AS revenue
FROM headers h JOIN (SELECT DISTINCT * FROM valued_items) USING (order_id)
GROUP BY store_id
