WITH measured AS (
    SELECT origin, arrived_at::DATE AS arrival_date, vendorid,
           unnest(['trip_distance', 'duration_minutes', 'fare_amount', 'total_amount']) AS measure,
           unnest([trip_distance, minutes, fare_amount, total_amount]) AS value
    FROM described
), tested AS (
    SELECT *, IF(mark = -1, value IS NULL, coalesce(value <= mark, false))::INT AS holds
    FROM (
        SELECT *, unnest([-1, 0, 0.5, 1, 1.5, 2, 3, 5, 7, 10, 15, 20, 30, 50, 100]) AS mark
        FROM measured
    )
), history AS (
    SELECT measure, mark, avg(holds) AS usual FROM tested WHERE origin = 'trips' GROUP BY ALL
), deliveries AS (
    SELECT arrival_date, vendorid, measure, mark, count(*) AS records, avg(holds) AS share
    FROM tested WHERE origin = 'feed' GROUP BY ALL
)
SELECT arrival_date, vendorid, measure, records, max(abs(share - usual)) AS shift,
       shift > 0.1 + 1.95 / sqrt(records) AS has_drifted
FROM deliveries LEFT JOIN history USING (measure, mark)
GROUP BY arrival_date, vendorid, measure, records
