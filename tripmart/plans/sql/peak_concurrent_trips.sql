WITH ends AS (
    SELECT unnest([pickup, tpep_dropoff_datetime]) AS moment, unnest([1, -1]) AS step
    FROM trip WHERE minutes > 0
), midnights AS (
    SELECT unnest(generate_series(min(moment)::DATE::TIMESTAMP, max(moment), INTERVAL 1 DAY)), 0
    FROM ends
), loads AS (
    SELECT *, sum(step) OVER (ORDER BY moment)::BIGINT AS under_way
    FROM (FROM ends UNION ALL FROM midnights)
)
SELECT DISTINCT ON (trip_date)
       moment::DATE AS trip_date, under_way AS peak_trips, moment AS first_reached_at
FROM loads
WHERE under_way > 0
ORDER BY trip_date, under_way DESC, moment
