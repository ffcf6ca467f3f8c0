WITH openings AS (
    SELECT * FROM records
    WHERE order_id IS NOT NULL
    QUALIFY [order_status, store_id] IS DISTINCT FROM
        lag([order_status, store_id])
        OVER (PARTITION BY order_id ORDER BY updated_at, change_id)
),
periods AS (
    SELECT *,
           epoch(lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at, change_id)
                 - updated_at) / 3600 AS hours
    FROM openings
)
SELECT store_id, order_status, count(hours) AS ended_periods,
       count(*) - count(hours) AS open_periods, avg(hours) AS mean_hours, max(hours) AS max_hours
FROM periods
GROUP BY ALL
