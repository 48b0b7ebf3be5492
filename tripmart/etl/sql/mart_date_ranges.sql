SELECT range_name, payment_type_name, count(*) AS trips, round(sum(paid), 2)::DOUBLE AS revenue,
       round(avg(miles)::DECIMAL(28, 10), 2)::DOUBLE AS avg_distance,
       min(pickup) AS first_pickup, max(pickup) AS last_pickup
FROM trip
JOIN (VALUES ('before', DATE '-infinity', DATE '2023-12-24'),
             ('holidays', DATE '2023-12-25', DATE '2024-01-07'),
             ('after', DATE '2024-01-08', DATE 'infinity'),
             ('leap_day', DATE '2024-02-29', DATE '2024-02-29')
) AS ranges (range_name, first_date, last_date) ON pickup::DATE BETWEEN first_date AND last_date
WHERE timed
GROUP BY ALL
