SELECT dayname(pickup) AS day_of_week, count(*) AS trips, round(sum(paid), 2)::DOUBLE AS revenue,
       round(sum(paid * 100) / count(paid)) / 100 AS avg_fare
FROM trip
WHERE timed
GROUP BY ALL
