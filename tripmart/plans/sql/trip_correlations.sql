SELECT round(nullif(corr(trip_distance, total_amount), 'NaN'), 4) AS distance_revenue_correlation,
       round(nullif(corr(passenger_count, total_amount), 'NaN'), 4)
           AS passenger_revenue_correlation,
       round(nullif(corr(trip_distance, tip_amount), 'NaN'), 4) AS distance_tip_correlation
FROM trips
WHERE trip_distance IS NOT NULL AND passenger_count IS NOT NULL
