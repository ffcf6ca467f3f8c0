SELECT store_id, strftime(shipped_date, '%Y/%m') AS month,
       count(*) FILTER (shipped_date <= required_date) AS on_time,
       count(*) FILTER (shipped_date > required_date) AS late,
       count(*) FILTER (required_date IS NULL) AS no_promise,
       avg((shipped_date <= required_date)::INTEGER) AS on_time_share,
       avg(shipped_date - required_date) FILTER (shipped_date > required_date) AS mean_days_late
FROM clean_orders
GROUP BY ALL
