WITH flagged AS (
    SELECT *,
           [order_status, store_id, staff_id] IS DISTINCT FROM
               lag([order_status, store_id, staff_id])
               OVER (PARTITION BY order_id ORDER BY updated_at, change_id) AS opens
    FROM records
    WHERE order_id IS NOT NULL
),
numbered AS (
    SELECT *,
           (sum(opens::INTEGER) OVER so_far)::INTEGER AS version_no
    FROM flagged
    WINDOW so_far AS (PARTITION BY order_id ORDER BY updated_at, change_id)
)
SELECT order_id, version_no, order_status, store_id, staff_id, min(updated_at) AS valid_from,
       lead(min(updated_at)) OVER (PARTITION BY order_id ORDER BY version_no) AS valid_to,
       count(*) AS record_count
FROM numbered
GROUP BY order_id, version_no, order_status, store_id, staff_id
