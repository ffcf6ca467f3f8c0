WITH seen AS (
    SELECT updated_at, landed_at::DATE + (landed_at::TIME > TIME '17:00:00')::INTEGER AS run_date
    FROM records
),
runs AS (
    SELECT run_date, (SELECT max(updated_at) FROM seen WHERE run_date < run.run_date) AS watermark
    FROM (SELECT DISTINCT run_date FROM seen) run
)
SELECT run_date, watermark, count(*) AS seen, count(*) FILTER (updated_at <= watermark) AS missed,
       max(date_sub('second', updated_at, watermark)) FILTER (updated_at <= watermark)
           AS lookback_seconds
FROM seen JOIN runs USING (run_date)
GROUP BY run_date, watermark
