SELECT trip_id,
       dense_rank() OVER (ORDER BY pickup_latitude, pickup_longitude) - 1 AS pickup_location_id
FROM trips
WHERE pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL
UNION ALL
SELECT trip_id, NULL FROM trips WHERE pickup_latitude IS NULL OR pickup_longitude IS NULL
