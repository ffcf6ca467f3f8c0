WITH waits AS (
    SELECT store_id, coalesce(min(shipped_date) <= '2024-12-31', false) AS has_shipped,
           greatest(least(min(shipped_date), DATE '2024-12-31') - min(order_date), 0)::INTEGER
               AS days
    FROM typed_orders
    WHERE order_id IS NOT NULL AND store_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY order_id, store_id
    HAVING (count(shipped_date) > 0 OR count(*) FILTER (order_status = 3) = 0)
       AND min(order_date) <= '2024-12-31'
),
steps AS (
    SELECT store_id, days,
           (SELECT count(*) FROM waits WHERE store_id = w.store_id AND days >= w.days) AS waiting,
           count(*) AS shipped
    FROM waits w
    WHERE has_shipped
    GROUP BY store_id, days
)
SELECT *,
       1 - product(1 - shipped / waiting) OVER (PARTITION BY store_id ORDER BY days)
           AS shipped_share
FROM steps
