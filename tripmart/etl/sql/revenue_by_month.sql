SELECT year(pickup)::INT AS pick_year, month(pickup)::INT AS pick_month, count(*) AS trips,
       round(sum(paid), 2)::DOUBLE AS revenue
FROM trip
WHERE timed
GROUP BY ALL
