WITH months AS (
    SELECT store_id, date_trunc('month', order_date) AS start, sum(per_line) AS revenue
    FROM sales
    WHERE discount IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT strftime(m.start, '%Y/%m') AS month, count(*) AS stores, sum(m.revenue)::DOUBLE AS revenue,
       count(y.revenue) AS comparable_stores,
       (sum(m.revenue) FILTER (y.revenue IS NOT NULL))::DOUBLE / nullif(sum(y.revenue), 0)
           AS comparable_ratio
FROM months m
LEFT JOIN months y ON y.store_id = m.store_id AND y.start = m.start - INTERVAL 1 YEAR
GROUP BY m.start
