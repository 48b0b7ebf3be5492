WITH latest AS (
    SELECT DISTINCT ON (trip_id)
           trip_id, tpep_pickup_datetime AS pickup, payment_type,
           tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AS timed,
           total_amount::DECIMAL(28, 8) AS paid, trip_distance::DECIMAL(28, 8) AS miles
    FROM trip_corrections ORDER BY trip_id, corrected_at DESC, correction_id DESC
), staged AS (
    SELECT unnest(['built', 'merged']) AS stage, * FROM trip
    UNION ALL BY NAME
    SELECT unnest(['merged', 'corrected']) AS stage, * FROM feed_trip
    UNION ALL BY NAME
    SELECT 'corrected' AS stage, * FROM trip ANTI JOIN latest USING (trip_id)
    UNION ALL BY NAME
    SELECT 'corrected' AS stage, * FROM latest
)
SELECT stage, IF(timed, pickup::DATE, NULL) AS pickup_date, count(*) AS trips,
       round(sum(paid) FILTER (timed), 2)::DOUBLE AS total_revenue,
       round(sum(miles) FILTER (timed), 2)::DOUBLE AS total_distance,
       count(*) AS dashboard_trips, count(*) FILTER (payment_type = 4) AS disputes
FROM staged
GROUP BY ALL
