SELECT count(*) AS total_trips, round(sum(paid), 2)::DOUBLE AS total_revenue,
       round(sum(paid * 100) / count(paid)) / 100 AS avg_fare
FROM trip
WHERE timed
  AND pickup::DATE BETWEEN '2023-12-01' AND '2024-01-31'
  AND payment_type IN (1, 2)
  AND ratecodeid NOT BETWEEN 2 AND 6
  AND passenger_count BETWEEN 1 AND 4
