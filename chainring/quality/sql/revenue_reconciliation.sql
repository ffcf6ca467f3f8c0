WITH pairs AS (
    SELECT order_id, count(*) AS times FROM clean_orders JOIN clean_stores USING (store_id)
    GROUP BY ALL
),
judged AS (
    SELECT *,
           quantity * list_price::DECIMAL(28, 4) AS gross,
           CASE WHEN order_id IS NULL OR item_id IS NULL OR product_id IS NULL
                     OR (quantity > 0 AND list_price > 0) IS NOT TRUE THEN 'line_rejected'
                WHEN (order_id IN (SELECT order_id FROM raw_orders)) IS NOT TRUE THEN 'no_order'
                WHEN order_id NOT IN (SELECT order_id FROM clean_orders) THEN 'order_rejected'
                WHEN times IS NULL THEN 'no_store'
                WHEN discount IS NULL THEN 'no_discount'
                ELSE 'reported' END AS outcome
    FROM raw_order_items LEFT JOIN pairs USING (order_id)
)
SELECT outcome, count(*) AS line_count, coalesce(sum(gross), 0)::DOUBLE AS gross_value,
       sum(if(outcome = 'reported', gross - discount, 0))::DOUBLE AS value_once,
       sum(if(outcome = 'reported', (gross - discount) * times, 0))::DOUBLE AS value_reported
FROM judged
GROUP BY ALL
