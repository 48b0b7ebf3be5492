SELECT unnest(['Average Trip Distance', 'Total Distance Traveled', 'Longest Trip']) AS metric,
       unnest([round(sum(miles * 100) / count(miles)) / 100,
               round(sum(miles), 2)::DOUBLE,
               max(trip_distance)]) AS value,
       'Miles' AS unit
FROM trip
