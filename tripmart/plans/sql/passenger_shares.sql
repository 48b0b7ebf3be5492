SELECT passenger_count, count(*) AS trips, round(sum(paid), 2)::DOUBLE AS revenue,
       round(sum(paid * 100) / count(paid)) / 100 AS avg_fare,
       round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS trip_share_pct
FROM trip
WHERE passenger_count IS NOT NULL
GROUP BY 1
