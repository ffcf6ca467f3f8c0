SELECT *,
       CASE WHEN landed_at <= '2025-02-01 17:00:00' THEN 1
            WHEN landed_at <= '2025-02-02 17:00:00' THEN 2
            ELSE 3 END AS run_no
FROM order_feed
