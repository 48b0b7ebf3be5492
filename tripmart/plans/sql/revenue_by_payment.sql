SELECT payment_type_name, count(*) AS trips, round(sum(paid), 2)::DOUBLE AS total_revenue,
       round(sum(paid * 100) / count(paid)) / 100 AS avg_revenue,
       round(sum(paid * 1000000) / nullif(sum(sum(paid * 100)) OVER (), 0)) / 100
           AS revenue_share_pct
FROM trip
WHERE payment_type IS NOT NULL
GROUP BY 1
