WITH versions AS (
    SELECT order_id, store_id, order_date, 1 AS was, 0 AS now FROM clean_orders
    UNION ALL
    SELECT order_id, store_id, order_date, 0, 1
    FROM clean_orders ANTI JOIN newest_records USING (order_id)
    UNION ALL
    SELECT order_id, store_id, order_date, 0, 1
    FROM newest_records
    WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND shipped_date IS NOT NULL
),
cells AS (
    SELECT order_id, store_id, strftime(order_date, '%Y/%m') AS month,
           sum(was)::INTEGER AS was, sum(now)::INTEGER AS now
    FROM versions
    GROUP BY ALL
),
explained AS (
    SELECT cells.*, coalesce(total, 0) AS amount, (now - was) * amount AS difference,
           CASE WHEN sum(was) OVER (PARTITION BY order_id) = 0 THEN 'added'
                WHEN sum(now) OVER (PARTITION BY order_id) = 0 THEN 'removed'
                WHEN was = 0 THEN 'in'
                WHEN now = 0 THEN 'out'
                ELSE 'repeats' END AS cause
    FROM cells
    LEFT JOIN (SELECT order_id, sum(per_line) AS total FROM valued_items GROUP BY ALL)
        USING (order_id)
)
SELECT store_id, month,
       sum(was * amount)::DOUBLE AS old_revenue, sum(now * amount)::DOUBLE AS new_revenue,
       count(*) FILTER (was <> now) AS restated_orders,
       sum(if(cause = 'added', difference, 0))::DOUBLE AS added,
       sum(if(cause = 'removed', difference, 0))::DOUBLE AS removed,
       sum(if(cause = 'in', difference, 0))::DOUBLE AS moved_in,
       sum(if(cause = 'out', difference, 0))::DOUBLE AS moved_out,
       sum(if(cause = 'repeats', difference, 0))::DOUBLE AS repeats_dropped
FROM explained
GROUP BY ALL
