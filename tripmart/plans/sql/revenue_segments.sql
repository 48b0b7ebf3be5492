SELECT CASE WHEN total_amount IS NULL OR total_amount < 20 THEN 'Low Value (< $20)'
            WHEN total_amount < 50 THEN 'Medium Value ($20-$50)'
            ELSE 'High Value (>= $50)' END AS revenue_segment,
       count(*) AS trip_count,
       round(sum(paid), 2)::DOUBLE AS segment_revenue,
       round(sum(paid * 100) / count(paid)) / 100 AS avg_revenue,
       round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS pct_of_trips
FROM trip
GROUP BY 1
