WITH found AS (
    SELECT arrived_at::DATE AS arrival_date, vendorid, count(*) AS records,
           3 * count(*) - count(pickup) - count(paid) - count(fare) AS missing,
           count(*) - count(DISTINCT record_id) AS repeated,
           count(*) FILTER (paid NOT BETWEEN 0 AND 1000) + count(*) FILTER (fare < 0) AS mispriced,
           count(*) FILTER (miles NOT BETWEEN 0 AND 100) AS mismeasured
    FROM feed_record GROUP BY ALL
)
SELECT arrival_date, vendorid, records,
       100 * (records - missing) / records AS completeness_score,
       100 * (records - repeated) / records AS uniqueness_score,
       100 * (records - mispriced) / records AS revenue_score,
       100 * (records - mismeasured) / records AS distance_score,
       round(2500 * (4 * records - missing - repeated - mispriced - mismeasured) / records) / 100
           AS overall_score,
       CASE WHEN overall_score >= 95 THEN 'PASS' WHEN overall_score >= 80 THEN 'WARNING'
            ELSE 'FAIL' END AS status
FROM found
