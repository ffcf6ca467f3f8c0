SELECT *, units / sum(units) OVER (PARTITION BY category_id) AS unit_share
FROM (
    SELECT category_id,
           CASE WHEN discount IS NULL THEN 'unknown'
                WHEN discount <= 0 THEN 'none'
                WHEN discount < 0.10 * list_price::DECIMAL(28, 2) THEN 'light'
                WHEN discount < 0.25 * list_price::DECIMAL(28, 2) THEN 'medium'
                ELSE 'deep' END AS band,
           count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(gross)::DOUBLE AS gross_value
    FROM sales LEFT JOIN product_categories USING (product_id)
    GROUP BY ALL
)
