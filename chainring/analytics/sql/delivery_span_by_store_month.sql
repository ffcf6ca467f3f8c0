SELECT store_id, month, order_count, negative_spans, list_avg(spans) AS mean_days,
       spans[(len(spans) * 50 + 99) // 100] AS p50_days,
       spans[(len(spans) * 95 + 99) // 100] AS p95_days,
       spans[-1] AS max_days
FROM (
    SELECT store_id, order_compet AS month, count(*) AS order_count,
           count(*) FILTER (delivery_span < 0) AS negative_spans,
           list(delivery_span ORDER BY delivery_span) FILTER (delivery_span >= 0) AS spans
    FROM clean_orders
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
