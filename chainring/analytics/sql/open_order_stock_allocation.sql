WITH open_orders AS (
    SELECT order_id, min(store_id) AS store_id, min(order_date) AS order_date
    FROM typed_orders
    WHERE order_id IS NOT NULL AND store_id IS NOT NULL
    GROUP BY order_id
    HAVING count(*) FILTER (order_status IN (1, 2)) = count(*) AND count(shipped_date) = 0
),
queued AS (
    SELECT order_id, product_id, store_id, sum(quantity)::BIGINT AS wanted,
           sum(sum(quantity)) OVER (
               PARTITION BY store_id, product_id ORDER BY order_date NULLS LAST, order_id
           ) AS through
    FROM open_orders JOIN clean_items USING (order_id)
    GROUP BY order_id, product_id, store_id, order_date
)
SELECT order_id, product_id, store_id, wanted,
       (least(through, greatest(on_hand, 0))
           - least(through - wanted, greatest(on_hand, 0)))::BIGINT
           AS allocated,
       wanted - allocated AS shortfall
FROM queued LEFT JOIN positions USING (store_id, product_id)
