SELECT unnest(['P10', 'P25', 'P50 (Median)', 'P75', 'P90', 'P95', 'P99']) AS percentile,
       unnest(quantile_cont(total_amount, [0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99])) AS value
FROM trips
