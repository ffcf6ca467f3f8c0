SELECT coalesce(least_id, customer_id) AS person_id, count(DISTINCT customer_id) AS accounts,
       count(DISTINCT order_id) AS order_count, sum(per_line)::DOUBLE AS spend,
       max(order_date) AS last_order
FROM sales
LEFT JOIN (SELECT customer_id, min(other) AS least_id FROM linked_accounts GROUP BY ALL)
    USING (customer_id)
GROUP BY ALL
