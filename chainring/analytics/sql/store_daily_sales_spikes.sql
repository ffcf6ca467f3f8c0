WITH daily AS (
    SELECT store_id, order_date, sum(quantity)::BIGINT AS units
    FROM sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
looking_back AS (
    SELECT d.*, coalesce(earlier.units, 0) AS units_then
    FROM (SELECT *, unnest(range(1, 29))::INTEGER AS back FROM daily) d
    LEFT JOIN daily earlier
        ON earlier.store_id = d.store_id AND earlier.order_date = d.order_date - back
)
SELECT store_id, order_date, units,
       (units + sum(units_then) FILTER (back <= 6))::BIGINT AS units_7d,
       avg(units_then) AS baseline_mean,
       CASE WHEN min(units_then) < max(units_then)
            THEN (units - avg(units_then)) / stddev_pop(units_then) END AS spike_score
FROM looking_back
GROUP BY store_id, order_date, units
