SELECT date_trunc('hour', pickup) AS hour_start, count(*) AS trips
FROM trip
WHERE timed
GROUP BY ALL
