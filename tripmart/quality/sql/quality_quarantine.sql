SELECT *, concat_ws(',',
           IF(total_amount IS NULL, 'null_total_amount', NULL),
           IF(fare_amount IS NULL, 'null_fare_amount', NULL),
           IF(tpep_pickup_datetime IS NULL, 'null_pickup', NULL),
           IF(total_amount < 0, 'negative_revenue', NULL),
           IF(total_amount > 1000, 'high_revenue_outliers', NULL),
           IF(fare_amount < 0, 'negative_fare', NULL),
           IF(trip_distance < 0, 'negative_distance', NULL),
           IF(trip_distance > 100, 'extreme_distance', NULL)) AS reasons
FROM trips
WHERE reasons <> ''
