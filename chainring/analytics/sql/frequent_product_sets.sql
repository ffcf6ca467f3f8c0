WITH RECURSIVE occurrences (order_id, ids) AS (
    SELECT order_id, [product_id] FROM basket_members
    UNION ALL
    SELECT order_id, list_append(ids, product_id)
    FROM occurrences JOIN basket_members USING (order_id)
    WHERE product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= 20
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INTEGER AS set_size, count(*) AS baskets
FROM occurrences
WHERE len(ids) >= 2
GROUP BY ALL
