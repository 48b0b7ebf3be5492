SELECT IF(timed, pickup::DATE, NULL) AS pickup_date, payment_type_name, rate_code_name,
       passenger_count, count(*) AS trips, count(paid) AS priced_trips,
       round(sum(paid), 2)::DOUBLE AS revenue
FROM trip
GROUP BY ALL
