SELECT unnest(['Total Revenue', 'Total Trips', 'Average Trip Value', 'Average Trip Distance',
               'Total Tips', 'Average Tip Percentage', 'Tip Rate']) AS kpi_name,
       unnest([round(sum(paid), 2)::DOUBLE,
               count(*)::DOUBLE,
               round(sum(paid * 100) / count(paid)) / 100,
               round(sum(miles * 100) / count(miles)) / 100,
               round(sum(tip), 2)::DOUBLE,
               round(favg(100 * tip / nullif(fare, 0))::DECIMAL(28, 10), 2)::DOUBLE,
               round(10000 * count(*) FILTER (tip > 0) / nullif(count(*), 0)) / 100]) AS kpi_value,
       unnest(['USD', 'Trips', 'USD', 'Miles', 'USD', '%', '%']) AS unit,
       'Higher is better' AS direction
FROM trip
