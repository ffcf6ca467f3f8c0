SELECT customer_id, last_order, order_count, total::DOUBLE AS spend,
       (1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY total) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT customer_id, max(order_date) AS last_order, count(DISTINCT order_id) AS order_count,
           coalesce(sum(per_line), 0) AS total
    FROM sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
