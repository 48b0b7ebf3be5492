SELECT pickup::DATE AS pickup_date, count(*) AS trips, round(sum(paid), 2)::DOUBLE AS revenue,
       min(trip_id) AS min_trip_id, max(trip_id) AS max_trip_id
FROM trip
GROUP BY ALL
