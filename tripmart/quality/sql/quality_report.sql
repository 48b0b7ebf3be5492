WITH counted (check_name, total_rows, findings, needed) AS (
    SELECT 'fact_table_nulls', count(*),
           3 * count(*) - count(trip_id) - count(paid) - count(fare), 95
    FROM trip
    UNION ALL
    SELECT 'datetime_dim_nulls', count(*), count(*) - count(pickup), 95
    FROM (SELECT DISTINCT pickup, tpep_dropoff_datetime FROM trip)
    UNION ALL
    SELECT 'duplicate_detection', count(*),
           count(*) - count(DISTINCT trip_id), nextafter(99e0, 100e0)
    FROM trip
    UNION ALL
    SELECT 'revenue_validation', count(*),
           count(*) FILTER (paid NOT BETWEEN 0 AND 1000) + count(*) FILTER (fare < 0), 99
    FROM trip
    UNION ALL
    SELECT 'distance_validation', count(*), count(*) FILTER (miles NOT BETWEEN 0 AND 100), 99
    FROM trip
), scored AS (
    SELECT *, 100 * (total_rows - findings) / nullif(total_rows, 0) AS score FROM counted
)
SELECT * EXCLUDE (needed),
       CASE WHEN score IS NULL THEN 'EMPTY' WHEN score >= needed THEN 'PASS'
            ELSE 'FAIL' END AS status
FROM scored
UNION ALL
SELECT 'overall', NULL, NULL, mean,
       CASE WHEN mean IS NULL THEN 'EMPTY' WHEN mean >= 95 THEN 'PASS'
            WHEN mean >= 80 THEN 'WARNING' ELSE 'FAIL' END
FROM (SELECT round(avg(score)::DECIMAL(28, 10), 2)::DOUBLE AS mean FROM scored)
