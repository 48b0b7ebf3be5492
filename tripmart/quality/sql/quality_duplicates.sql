SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_longitude, pickup_latitude,
       count(*) AS records,
       count(DISTINCT (passenger_count, trip_distance, ratecodeid, store_and_fwd_flag,
                       dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra,
                       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount))
           AS versions,
       min(trip_id) AS first_trip_id, round(sum(paid), 2)::DOUBLE AS net_amount
FROM trip
WHERE timed AND vendorid + pickup_longitude + pickup_latitude IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
