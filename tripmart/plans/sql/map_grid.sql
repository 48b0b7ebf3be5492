SELECT floor(lat * 100)::INT AS lat_cell, floor(lon * 100)::INT AS lon_cell,
       count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs,
       coalesce(round(sum(paid), 2), 0)::DOUBLE AS pickup_revenue
FROM (
    SELECT pickup_latitude AS lat, pickup_longitude AS lon, true AS is_pickup, paid FROM trip
    UNION ALL
    SELECT dropoff_latitude, dropoff_longitude, false, NULL FROM trip
)
WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)
GROUP BY ALL
