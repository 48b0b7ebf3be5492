SELECT year(pickup)::INT AS pick_year, month(pickup)::INT AS pick_month, count(*) AS trips,
       round(sum(paid), 2)::DOUBLE AS revenue,
       round(sum(paid * 100) / count(paid)) / 100 AS avg_trip_value,
       round(sum(tip), 2)::DOUBLE AS total_tips,
       round(sum(miles * 100) / count(miles)) / 100 AS avg_distance
FROM trip
WHERE timed
GROUP BY ALL
