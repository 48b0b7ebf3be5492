SELECT trip_id, vendorid, start AS tpep_pickup_datetime,
       IF(timed, tpep_dropoff_datetime, NULL) AS tpep_dropoff_datetime,
       hour(start)::INT AS pick_hour, day(start)::INT AS pick_day, month(start)::INT AS pick_month,
       year(start)::INT AS pick_year, dayofweek(start)::INT + 1 AS pick_weekday,
       passenger_count, trip_distance, rate_code_name, store_and_fwd_flag,
       IF(pickup_longitude IS NULL, NULL, pickup_latitude) AS pickup_latitude,
       IF(pickup_latitude IS NULL, NULL, pickup_longitude) AS pickup_longitude,
       IF(dropoff_longitude IS NULL, NULL, dropoff_latitude) AS dropoff_latitude,
       IF(dropoff_latitude IS NULL, NULL, dropoff_longitude) AS dropoff_longitude,
       payment_type_name, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount,
       100 * tip_amount / nullif(fare_amount, 0) AS tip_percentage, minutes AS duration_minutes
FROM (SELECT *, IF(timed, pickup, NULL) AS start FROM trip)
