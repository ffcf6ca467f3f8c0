WITH newest AS (
    SELECT 1 AS version, * FROM records
    WHERE order_id IS NOT NULL AND landed_at < '2025-02-15'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
    UNION ALL
    SELECT 2, * FROM newest_records
),
published AS (
    SELECT * FROM newest
    WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND shipped_date IS NOT NULL
)
SELECT order_id,
       CASE WHEN a.version IS NULL THEN 'added'
            WHEN b.version IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN concat_ws(
           ',',
           CASE WHEN a.customer_id IS DISTINCT FROM b.customer_id THEN 'customer_id' END,
           CASE WHEN a.order_status IS DISTINCT FROM b.order_status THEN 'order_status' END,
           CASE WHEN a.order_date IS DISTINCT FROM b.order_date THEN 'order_date' END,
           CASE WHEN a.shipped_date IS DISTINCT FROM b.shipped_date THEN 'shipped_date' END,
           CASE WHEN a.store_id IS DISTINCT FROM b.store_id THEN 'store_id' END,
           CASE WHEN a.staff_id IS DISTINCT FROM b.staff_id THEN 'staff_id' END
       ) END AS changed_columns
FROM (SELECT * FROM published WHERE version = 1) a
FULL JOIN (SELECT * FROM published WHERE version = 2) b USING (order_id)
WHERE changed_columns IS DISTINCT FROM ''
