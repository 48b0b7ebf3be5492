WITH routes AS (
    SELECT date_trunc('month', pickup)::DATE AS pickup_month,
           floor(pickup_latitude * 100)::INT AS from_lat_cell,
           floor(pickup_longitude * 100)::INT AS from_lon_cell,
           floor(dropoff_latitude * 100)::INT AS to_lat_cell,
           floor(dropoff_longitude * 100)::INT AS to_lon_cell,
           count(*) AS trips, round(sum(paid), 2)::DOUBLE AS revenue
    FROM trip
    WHERE timed
      AND abs(pickup_latitude) <= 90 AND abs(pickup_longitude) <= 180
      AND abs(dropoff_latitude) <= 90 AND abs(dropoff_longitude) <= 180
      AND NOT (pickup_latitude = 0 AND pickup_longitude = 0)
      AND NOT (dropoff_latitude = 0 AND dropoff_longitude = 0)
    GROUP BY ALL
)
SELECT pickup_month,
       (row_number() OVER (
           PARTITION BY pickup_month
           ORDER BY trips DESC, from_lat_cell, from_lon_cell, to_lat_cell, to_lon_cell
       ))::INT AS place,
       * EXCLUDE (pickup_month)
FROM routes
QUALIFY place <= 10
