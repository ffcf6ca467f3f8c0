SELECT category_id, year,
       (row_number() OVER (PARTITION BY category_id, year ORDER BY total DESC, product_id))::INTEGER
           AS place,
       product_id, total::DOUBLE AS revenue
FROM (
    SELECT category_id, year(order_date)::INTEGER AS year, product_id, sum(per_unit) AS total
    FROM category_sales
    WHERE discount IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 5
