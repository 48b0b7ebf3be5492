SELECT year(pickup)::INT AS pick_year, month(pickup)::INT AS pick_month, count(*) AS trips,
       round(sum(paid), 2)::DOUBLE AS revenue
FROM csv_trip
WHERE pickup IS NOT NULL AND dropoff IS NOT NULL
GROUP BY ALL
