WITH corrected AS (
    SELECT * FROM trips ANTI JOIN trip_corrections USING (trip_id)
    UNION ALL BY NAME
    SELECT * FROM trip_corrections
    QUALIFY row_number() OVER (
        PARTITION BY trip_id ORDER BY corrected_at DESC, correction_id DESC
    ) = 1
), earlier AS (
    SELECT pickup::DATE AS trip_date, count(*) AS n, coalesce(sum(paid), 0) AS paid
    FROM trip WHERE timed GROUP BY 1
), later AS (
    SELECT tpep_pickup_datetime::DATE AS trip_date, count(*) AS n,
           coalesce(sum(total_amount::DECIMAL(28, 8)), 0) AS paid
    FROM corrected WHERE trip_date IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL GROUP BY 1
)
SELECT trip_date, coalesce(earlier.n, 0) AS trips_before, coalesce(later.n, 0) AS trips_after,
       round(coalesce(earlier.paid, 0), 2)::DOUBLE AS revenue_before,
       round(coalesce(later.paid, 0), 2)::DOUBLE AS revenue_after,
       round(10000 * (coalesce(later.paid, 0) - earlier.paid) / nullif(earlier.paid, 0)) / 100
           AS revenue_change_pct
FROM earlier FULL JOIN later USING (trip_date)
