-- Is the mart there, and do its first numbers look right?

-- name: tables
SHOW TABLES;

-- name: table_counts
SELECT stack(8,
    'datetime_dim', (SELECT count(*) FROM datetime_dim),
    'passenger_count_dim', (SELECT count(*) FROM passenger_count_dim),
    'trip_distance_dim', (SELECT count(*) FROM trip_distance_dim),
    'rate_code_dim', (SELECT count(*) FROM rate_code_dim),
    'pickup_location_dim', (SELECT count(*) FROM pickup_location_dim),
    'dropoff_location_dim', (SELECT count(*) FROM dropoff_location_dim),
    'payment_type_dim', (SELECT count(*) FROM payment_type_dim),
    'fact_table', (SELECT count(*) FROM fact_table)
) AS (table_name, row_count);

-- name: fact_preview
TABLE fact_table LIMIT 10;

-- name: datetime_preview
TABLE datetime_dim LIMIT 10;

-- name: revenue_by_month
SELECT year(trip_date) AS pick_year, month(trip_date) AS pick_month,
       sum(n) AS trips, round(sum(paid), 2) AS revenue
FROM vw_subtotals WHERE trip_date IS NOT NULL
GROUP BY ALL ORDER BY ALL;

-- name: revenue_by_hour
SELECT pick_hour, sum(n) AS trips, round(sum(paid), 2) AS revenue
FROM vw_subtotals WHERE pick_hour IS NOT NULL
GROUP BY ALL ORDER BY ALL;

-- name: passenger_trip_averages
SELECT passenger_count, sum(n) AS trips,
       ratio(sum(miles), sum(n_miles)) AS avg_distance,
       ratio(sum(paid), sum(n_paid)) AS avg_fare,
       ratio(sum(tip), sum(n_tip)) AS avg_tip
FROM vw_subtotals WHERE passenger_count IS NOT NULL AND has_distance
GROUP BY passenger_count ORDER BY passenger_count;
