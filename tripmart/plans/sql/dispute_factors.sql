WITH levels AS (
    SELECT unnest(['vendor', 'rate', 'passengers', 'pickup_hour', 'pickup_weekday']) AS factor,
           unnest([vendorid::TEXT, rate_code_name, passenger_count::TEXT, hour(pickup)::TEXT,
                   dayname(pickup)]) AS level,
           payment_type,
           (SELECT count(*) FILTER (payment_type = 4) / count(*) FROM trips) AS usual
    FROM trip
)
SELECT factor, level, count(*) AS trips, count(*) FILTER (payment_type = 4) AS disputes,
       round(10000 * disputes / count(*)) / 100 AS dispute_rate_pct,
       round(round(100 * disputes / nullif(count(*) * usual, 0), 8)) / 100 AS lift,
       round(round(100 * (disputes - count(*) * usual)
                   / nullif(sqrt(count(*) * usual * (1 - usual)), 0), 8)) / 100 AS z_score
FROM levels
GROUP BY factor, level, usual
