SELECT hour_start, count(*) AS trips, round(sum(paid), 2)::DOUBLE AS revenue,
       round(sum(paid * 100) / count(paid)) / 100 AS avg_fare, round(sum(tip), 2)::DOUBLE AS tips,
       round(sum(miles * 100) / count(miles)) / 100 AS avg_distance
FROM (
    SELECT DISTINCT * EXCLUDE (record_id, arrived_at), date_trunc('hour', pickup) AS hour_start
    FROM feed_record
    WHERE arrived_at >= pickup AND arrived_at < hour_start + INTERVAL 2 HOURS
)
GROUP BY ALL
