WITH edged AS (
    SELECT *, [0, 1, 2, 5, 10, 20, 100]::DOUBLE[] AS edges FROM trip WHERE miles IS NOT NULL
)
SELECT list_max([edge FOR edge IN edges IF edge < trip_distance]) AS above_miles,
       list_min([edge FOR edge IN edges IF edge >= trip_distance]) AS through_miles,
       count(*) AS trips, round(sum(paid), 2)::DOUBLE AS revenue,
       round(sum(paid * 100) / count(paid)) / 100 AS avg_fare,
       round(sum(paid * 10000) / nullif(sum(miles * 100), 0)) / 100 AS revenue_per_mile,
       round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS pct_of_trips
FROM edged
GROUP BY 1, 2
