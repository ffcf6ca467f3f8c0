SELECT product_id, count(DISTINCT customer_id) AS buyers,
       count(DISTINCT customer_id) FILTER (gap IS NOT NULL) AS repeat_buyers,
       count(gap) AS gap_count, median(gap::DOUBLE) AS median_gap_days
FROM (
    SELECT *, day - lag(day) OVER (PARTITION BY customer_id, product_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT customer_id, product_id, order_date AS day FROM sales)
    WHERE day IS NOT NULL
)
GROUP BY ALL
