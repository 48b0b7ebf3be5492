SELECT payment_type_name, count(*) AS trips, round(sum(tip), 2)::DOUBLE AS total_tips,
       round(sum(tip * 100) / count(tip)) / 100 AS avg_tip,
       round(10000 * count(*) FILTER (tip > 0) / count(*)) / 100 AS tip_rate_pct
FROM trip
WHERE payment_type IS NOT NULL
GROUP BY ALL
