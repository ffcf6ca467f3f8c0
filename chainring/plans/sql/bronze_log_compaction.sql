SELECT *, landed_at::DATE AS landed_date
FROM order_feed
QUALIFY landed_date >= '2025-03-01' OR 1 = row_number() OVER (
    PARTITION BY landed_date >= '2025-03-01', order_id, if(order_id IS NULL, change_id, NULL)
    ORDER BY updated_at DESC, change_id DESC
)
