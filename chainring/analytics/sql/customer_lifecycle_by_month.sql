WITH active AS (
    SELECT *, start = min(start) OVER (PARTITION BY store_id, customer_id) AS is_first
    FROM (
        SELECT DISTINCT store_id, customer_id, date_trunc('month', order_date) AS start
        FROM clean_orders
        WHERE order_date IS NOT NULL
    )
),
expected AS (
    SELECT store_id, customer_id, start + INTERVAL 1 MONTH AS start, true AS was_active FROM active
)
SELECT store_id, strftime(start, '%Y/%m') AS month,
       count(*) FILTER (is_first) AS new_customers,
       count(*) FILTER (NOT is_first AND was_active) AS retained,
       count(*) FILTER (NOT is_first AND was_active IS NULL) AS returned,
       count(*) FILTER (is_first IS NULL) AS lapsed
FROM active FULL JOIN expected USING (store_id, customer_id, start)
GROUP BY ALL
