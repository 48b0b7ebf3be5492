SELECT count(*) AS total_trips, round(sum(paid), 2)::DOUBLE AS total_revenue,
       round(sum(paid * 100) / count(paid)) / 100 AS avg_revenue,
       round(min(paid), 2)::DOUBLE AS min_revenue, round(max(paid), 2)::DOUBLE AS max_revenue,
       round(sum(miles * 100) / count(miles)) / 100 AS avg_distance,
       round(sum(tip * 100) / count(tip)) / 100 AS avg_tip
FROM trip
