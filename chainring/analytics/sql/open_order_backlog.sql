WITH waits AS (
    SELECT order_id, store_id, min(order_date) AS opens,
           if(min(shipped_date) < min(order_date), min(order_date), min(shipped_date)) AS closes
    FROM typed_orders
    WHERE order_id IS NOT NULL AND store_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
    HAVING count(shipped_date) > 0 OR count(*) FILTER (order_status = 3) = 0
),
event_days AS (
    SELECT store_id, opens AS day FROM waits
    UNION
    SELECT store_id, closes FROM waits WHERE closes IS NOT NULL
)
SELECT store_id, day, count(*) FILTER (opens = day) AS opened,
       count(*) FILTER (closes = day) AS closed,
       count(*) FILTER (opens <= day AND (closes IS NULL OR closes > day)) AS backlog
FROM event_days JOIN waits USING (store_id)
GROUP BY store_id, day
