SELECT hour(pickup)::INT AS pick_hour, count(*) AS trips,
       count(*) FILTER (minutes <= 0) AS nonpositive_trips,
       avg(minutes) FILTER (minutes > 0) AS avg_minutes,
       quantile_cont(minutes, 0.5) FILTER (minutes > 0) AS median_minutes,
       quantile_cont(minutes, 0.95) FILTER (minutes > 0) AS p95_minutes,
       max(minutes) FILTER (minutes > 0) AS max_minutes
FROM trip
WHERE timed
GROUP BY ALL
