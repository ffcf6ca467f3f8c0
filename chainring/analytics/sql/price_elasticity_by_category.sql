WITH points AS (
    SELECT category_id, product_id, order_compet,
           ln(sum(gross)::DOUBLE / sum(quantity)) AS x, ln(sum(quantity)) AS y
    FROM category_sales
    GROUP BY ALL
),
centred AS (
    SELECT category_id, product_id, x - avg(x) OVER product AS x, y - avg(y) OVER product AS y
    FROM points
    WINDOW product AS (PARTITION BY product_id)
)
SELECT category_id, count(DISTINCT product_id) AS products, count(*) AS points,
       CASE WHEN max(abs(x)) > 1e-12 THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred
GROUP BY ALL
