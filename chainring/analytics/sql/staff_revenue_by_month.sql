SELECT store_id, staff_id, order_compet AS month,
       CASE WHEN staff_id IS NULL THEN 'unassigned'
            WHEN staff_id IN (SELECT staff_id FROM raw_staffs WHERE active = 1) THEN 'active'
            WHEN staff_id IN (SELECT staff_id FROM raw_staffs) THEN 'former'
            ELSE 'unknown' END AS staff_state,
       count(DISTINCT order_id) AS order_count, sum(per_line)::DOUBLE AS revenue,
       (rank() OVER (PARTITION BY store_id, order_compet ORDER BY sum(per_line) DESC))::INTEGER
           AS store_rank
FROM sales
WHERE discount IS NOT NULL AND order_date IS NOT NULL
GROUP BY store_id, staff_id, order_compet
