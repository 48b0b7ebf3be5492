WITH hours AS (
    SELECT hour(pickup)::INT AS pick_hour, count(*) AS n FROM trip WHERE timed GROUP BY 1
)
SELECT 'Peak Hour' AS metric, max(n)::DOUBLE AS value,
       first(pick_hour ORDER BY n DESC, pick_hour) AS detail
FROM hours
UNION ALL
SELECT 'Average Trips per Hour', round(sum(n * 100) / count(*)) / 100, NULL FROM hours
