SELECT arrived_at::DATE + to_hours(6 * (hour(arrived_at) // 6 - steps_back)) AS period_start,
       vendorid, count(*) AS records, count(*) FILTER (payment_type = 4) AS disputes,
       round(10000 * disputes / records) / 100 AS dispute_rate_pct
FROM (SELECT *, unnest(range(4)) AS steps_back FROM (SELECT DISTINCT * FROM trip_feed))
GROUP BY 1, 2
