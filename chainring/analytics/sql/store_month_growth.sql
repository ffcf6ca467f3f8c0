WITH months AS (
    SELECT store_id, date_trunc('month', order_date) AS start, sum(per_line) AS revenue
    FROM sales
    WHERE discount IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.store_id, strftime(m.start, '%Y/%m') AS month, m.revenue::DOUBLE AS revenue,
       m.revenue::DOUBLE / nullif(p.revenue, 0) AS month_ratio,
       m.revenue::DOUBLE / nullif(y.revenue, 0) AS year_ratio,
       (sum(m.revenue) OVER (PARTITION BY m.store_id, year(m.start) ORDER BY m.start))::DOUBLE
           AS year_to_date
FROM months m
LEFT JOIN months p ON p.store_id = m.store_id AND p.start = m.start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.store_id = m.store_id AND y.start = m.start - INTERVAL 1 YEAR
