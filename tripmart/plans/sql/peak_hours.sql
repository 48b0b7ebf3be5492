SELECT hour(pickup)::INT AS pick_hour, count(*) AS trips, round(sum(paid), 2)::DOUBLE AS revenue,
       round(sum(paid * 100) / count(paid)) / 100 AS avg_fare,
       round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS pct_of_total_trips
FROM trip
WHERE timed
GROUP BY 1
