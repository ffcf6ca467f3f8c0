SELECT customer_id, count(*) AS order_count, sum(value)::DOUBLE AS spend,
       min(day) AS first_order, max(day) AS last_order,
       avg(gap) AS mean_gap_days, max(gap)::INTEGER AS max_gap_days
FROM (
    SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap
    FROM (
        SELECT customer_id, order_id, min(order_date) AS day, sum(per_line) AS value
        FROM sales
        GROUP BY ALL
    )
)
GROUP BY ALL
