WITH usual AS (
    SELECT product_id, order_compet AS month, list_price
    FROM sales
    WHERE order_date IS NOT NULL
    GROUP BY product_id, order_compet, list_price
    QUALIFY row_number() OVER (
        PARTITION BY product_id, order_compet ORDER BY count(*) DESC, list_price DESC
    ) = 1
),
steps AS (
    SELECT *, lag(list_price) OVER (PARTITION BY product_id ORDER BY month) AS price_before
    FROM usual
    QUALIFY list_price IS DISTINCT FROM price_before
)
SELECT product_id, month AS from_month,
       lead(month) OVER (PARTITION BY product_id ORDER BY month) AS until_month,
       list_price::DOUBLE AS price, list_price::DOUBLE / price_before AS price_ratio
FROM steps
