SELECT DISTINCT record_id, arrived_at, tpep_pickup_datetime, trip_distance, total_amount,
       IF(paid > (SELECT avg(paid) FROM trip), 'High Outlier', 'Low Outlier') AS outlier_type
FROM feed_record
WHERE abs(paid - (SELECT avg(paid) FROM trip)) > (SELECT 3 * stddev_samp(paid) FROM trip)
