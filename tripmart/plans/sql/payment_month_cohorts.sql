SELECT payment_type_name, date_trunc('month', pickup)::DATE AS cohort_month,
       count(DISTINCT trip_id) AS trips, round(sum(paid), 2)::DOUBLE AS cohort_revenue
FROM trip
WHERE timed AND payment_type IS NOT NULL
GROUP BY ALL
