WITH visits AS (
    SELECT DISTINCT customer_id, order_date, category_id,
           dense_rank() OVER (PARTITION BY customer_id ORDER BY order_date) AS visit
    FROM category_sales
)
SELECT a.category_id AS from_category, b.category_id AS to_category, count(*) AS moves,
       avg(b.order_date - a.order_date) AS mean_gap_days,
       count(*) / sum(count(*)) OVER (PARTITION BY a.category_id) AS move_share
FROM visits a JOIN visits b ON b.customer_id = a.customer_id AND b.visit = a.visit + 1
GROUP BY a.category_id, b.category_id
