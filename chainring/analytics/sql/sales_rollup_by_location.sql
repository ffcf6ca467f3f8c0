SELECT CASE WHEN state IS NULL THEN 'total'
            WHEN city IS NULL THEN 'state'
            WHEN store_id IS NULL THEN 'city'
            ELSE 'store' END AS level,
       state, city, store_id, sum(quantity)::BIGINT AS units,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customers,
       sum(per_line)::DOUBLE AS revenue
FROM sales JOIN clean_stores USING (store_id)
GROUP BY ROLLUP (state, city, store_id)
HAVING count(*) > 0
