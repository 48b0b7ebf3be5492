SELECT pickup::DATE AS trip_date, count(*) AS trips, count(*) FILTER (payment_type = 4) AS disputes,
       round(10000 * disputes / count(*)) / 100 AS dispute_rate_pct,
       coalesce(round(sum(paid) FILTER (payment_type = 4), 2), 0)::DOUBLE AS disputed_amount
FROM trip
WHERE timed
GROUP BY 1
