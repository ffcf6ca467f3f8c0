WITH firsts AS (
    SELECT customer_id, min(order_date) AS first_day, min(order_compet) AS cohort,
           count(*) OVER (PARTITION BY min(order_compet)) AS cohort_size
    FROM clean_orders
    WHERE order_date IS NOT NULL
    GROUP BY customer_id
)
SELECT cohort, date_diff('month', first_day, order_date)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM clean_orders JOIN firsts USING (customer_id)
WHERE order_date IS NOT NULL
GROUP BY cohort, months_since, cohort_size
