SELECT pickup::DATE AS metric_date, count(*) AS total_trips,
       count(DISTINCT vendorid) AS active_vendors, round(sum(paid), 2)::DOUBLE AS total_revenue,
       round(sum(paid * 100) / count(paid)) / 100 AS avg_trip_value,
       round(sum(tip), 2)::DOUBLE AS total_tips, bool_or(origin = 'feed') AS refreshed
FROM (FROM trip UNION ALL BY NAME FROM feed_trip)
WHERE timed
GROUP BY ALL
