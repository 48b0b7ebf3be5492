SELECT pickup_latitude, pickup_longitude, count(*) AS trips, round(sum(paid), 2)::DOUBLE AS revenue
FROM trip
WHERE pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL
GROUP BY ALL
