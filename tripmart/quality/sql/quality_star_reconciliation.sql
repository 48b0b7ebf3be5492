WITH losses AS (
    SELECT count(*) AS n,
           count(pickup) FILTER (NOT timed) AS tpep_pickup_datetime,
           count(tpep_dropoff_datetime) FILTER (NOT timed) AS tpep_dropoff_datetime,
           count(pickup_longitude) FILTER (pickup_latitude IS NULL) AS pickup_longitude,
           count(pickup_latitude) FILTER (pickup_longitude IS NULL) AS pickup_latitude,
           count(dropoff_longitude) FILTER (dropoff_latitude IS NULL) AS dropoff_longitude,
           count(dropoff_latitude) FILTER (dropoff_longitude IS NULL) AS dropoff_latitude,
           0 * count(COLUMNS(
               'trip_id|vendorid|count|distance|flag|amount|extra|tax|surcharge|name'
           ))
    FROM trip
)
SELECT column_name, n - lost AS kept, lost, 0::BIGINT AS changed
FROM losses UNPIVOT (lost FOR column_name IN (COLUMNS(* EXCLUDE (n))))
