SELECT 'total_revenue' AS chart, 'all' AS label, round(sum(paid), 2)::DOUBLE AS value FROM trip
UNION ALL
SELECT 'total_trips', 'all', count(*) FROM trip
UNION ALL
SELECT 'avg_fare', 'all', round(sum(paid * 100) / count(paid)) / 100 FROM trip
UNION ALL
SELECT 'revenue_by_payment', payment_type_name, round(sum(paid), 2) FROM trip GROUP BY 2
UNION ALL
SELECT 'revenue_by_rate_code', rate_code_name, round(sum(paid), 2) FROM trip GROUP BY 2
UNION ALL
SELECT 'avg_fare_by_passengers', passenger_count::TEXT, round(sum(paid * 100) / count(paid)) / 100
FROM trip GROUP BY 2
