WITH purchases AS (
    SELECT DISTINCT customer_id, order_date, category_id FROM category_sales
),
twos AS (
    SELECT a.customer_id, a.category_id AS first_category, b.category_id AS second_category,
           min(b.order_date) AS completed
    FROM purchases a
    JOIN purchases b ON b.customer_id = a.customer_id AND b.order_date > a.order_date
    GROUP BY ALL
),
followed AS (
    SELECT customer_id, first_category, second_category, NULL::BIGINT AS third_category FROM twos
    UNION
    SELECT customer_id, first_category, second_category, category_id
    FROM twos JOIN purchases USING (customer_id)
    WHERE order_date > completed
)
SELECT first_category, second_category, third_category, count(*) AS customers,
       count(*) / (SELECT count(DISTINCT customer_id) FROM purchases) AS support
FROM followed
GROUP BY 1, 2, 3
HAVING count(*) * 50 >= (SELECT count(DISTINCT customer_id) FROM purchases)
