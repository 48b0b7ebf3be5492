SELECT passenger_count, count(*) AS trips,
       round(sum(miles * 100) / count(miles)) / 100 AS avg_distance,
       round(sum(paid * 100) / count(paid)) / 100 AS avg_fare,
       round(sum(tip * 100) / count(tip)) / 100 AS avg_tip
FROM trip
WHERE passenger_count IS NOT NULL AND miles IS NOT NULL
GROUP BY ALL
