SELECT payment_type_name, count(*) AS trips, round(sum(paid), 2)::DOUBLE AS total_revenue,
       round(sum(paid * 100) / count(paid)) / 100 AS avg_revenue,
       round(sum(tip * 100) / count(tip)) / 100 AS avg_tip,
       round(favg(100 * tip / nullif(fare, 0))::DECIMAL(28, 10), 2)::DOUBLE AS avg_tip_percentage,
       round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS market_share_pct
FROM trip
WHERE payment_type IS NOT NULL
GROUP BY 1
