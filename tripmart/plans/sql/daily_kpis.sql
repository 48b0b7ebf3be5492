SELECT pickup::DATE AS metric_date, count(*) AS total_trips,
       count(DISTINCT vendorid) AS active_vendors,
       round(sum(paid), 2)::DOUBLE AS total_revenue,
       round(sum(paid * 100) / count(paid)) / 100 AS avg_trip_value,
       round(sum(tip), 2)::DOUBLE AS total_tips,
       round(sum(tip * 100) / count(tip)) / 100 AS avg_tip,
       round(sum(miles), 2)::DOUBLE AS total_distance,
       round(sum(miles * 100) / count(miles)) / 100 AS avg_distance,
       round(sum(tip * 1000000) / nullif(sum(fare * 100), 0)) / 100 AS tip_percentage
FROM trip
WHERE timed
GROUP BY ALL
