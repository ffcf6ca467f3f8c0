WITH dated AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_day
    FROM sales
    WHERE order_date IS NOT NULL
),
months AS (
    SELECT strftime(first_day, '%Y/%m') AS cohort,
           date_diff('month', first_day, order_date)::INTEGER AS months_since,
           count(DISTINCT customer_id) AS buyers, coalesce(sum(per_line), 0) AS spent
    FROM dated
    GROUP BY ALL
)
SELECT cohort, months_since, first_value(buyers) OVER so_far AS cohort_size,
       spent::DOUBLE AS revenue,
       (sum(spent) OVER so_far)::DOUBLE / first_value(buyers) OVER so_far AS value_per_customer
FROM months
WINDOW so_far AS (PARTITION BY cohort ORDER BY months_since)
