SELECT dropoff_latitude, dropoff_longitude, count(*) AS trips
FROM trips
WHERE dropoff_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL
GROUP BY ALL
