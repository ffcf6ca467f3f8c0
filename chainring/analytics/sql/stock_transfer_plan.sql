WITH balances AS (
    SELECT product_id, store_id, sum(units) AS surplus
    FROM (
        SELECT product_id, store_id, greatest(on_hand, 0) AS units FROM positions
        UNION ALL
        SELECT product_id, store_id, -quantity FROM sales
        WHERE order_date BETWEEN '2024-10-03' AND '2024-12-31'
    )
    GROUP BY ALL
),
stretches AS (
    SELECT *,
           sum(abs(surplus)) OVER (
               PARTITION BY product_id, sign(surplus) ORDER BY abs(surplus) DESC, store_id
           ) AS high,
           high - abs(surplus) AS low
    FROM balances
)
SELECT product_id, g.store_id AS from_store, t.store_id AS to_store,
       (least(g.high, t.high) - greatest(g.low, t.low))::BIGINT AS units
FROM stretches g JOIN stretches t USING (product_id)
WHERE g.surplus > 0 AND t.surplus < 0 AND units > 0
