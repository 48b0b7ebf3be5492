SELECT trip_id, IF(timed, pickup, NULL) AS tpep_pickup_datetime, trip_distance, total_amount,
       IF(paid > (SELECT avg(paid) FROM trip), 'High Outlier', 'Low Outlier') AS outlier_type
FROM trip
WHERE abs(paid - (SELECT avg(paid) FROM trip)) > (SELECT 3 * stddev_samp(paid) FROM trip)
ORDER BY total_amount DESC, trip_id
LIMIT 50
