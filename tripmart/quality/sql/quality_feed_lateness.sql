SELECT vendorid, count(*) AS records, count(*) FILTER (delay < 0) AS early_records,
       round(10000 * count(*) FILTER (delay > 60) / count(*)) / 100 AS over_an_hour_pct,
       quantile_cont(delay, 0.5) AS median_minutes, quantile_cont(delay, 0.95) AS p95_minutes,
       quantile_cont(delay, 0.99) AS p99_minutes, max(delay) AS max_minutes
FROM (
    SELECT vendorid, (epoch_us(arrived_at) - epoch_us(tpep_dropoff_datetime)) / 60e6 AS delay
    FROM trip_feed WHERE delay IS NOT NULL
)
GROUP BY vendorid
