SELECT round(sum(paid * 10000) / nullif(sum(miles * 100), 0)) / 100 AS revenue_per_mile,
       round(favg(paid / nullif(miles, 0))::DECIMAL(28, 10), 2)::DOUBLE AS avg_revenue_per_mile
FROM trip
WHERE miles IS NOT NULL
