WITH yearly AS (
    SELECT category_id, product_id, year(order_date)::INTEGER AS year,
           sum(quantity) AS units, sum(per_unit) AS revenue,
           sum(per_unit)::DOUBLE / sum(quantity) AS price
    FROM category_sales
    WHERE discount IS NOT NULL
    GROUP BY ALL
)
SELECT category_id, year, coalesce(sum(b.revenue), 0)::DOUBLE AS revenue_before,
       coalesce(sum((a.price - b.price) * a.units), 0) AS price_effect,
       coalesce(sum((a.units - b.units) * b.price), 0) AS volume_effect,
       coalesce(sum(a.revenue) FILTER (b.units IS NULL), 0)::DOUBLE AS new_products,
       coalesce(-sum(b.revenue) FILTER (a.units IS NULL), 0)::DOUBLE AS dropped_products,
       coalesce(sum(a.revenue), 0)::DOUBLE AS revenue
FROM yearly a
FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM yearly) b USING (category_id, product_id, year)
WHERE year > (SELECT year(min(order_date)) FROM sales WHERE discount IS NOT NULL)
  AND year <= (SELECT year(max(order_date)) FROM sales WHERE discount IS NOT NULL)
GROUP BY ALL
