SELECT trip_date, trips, cents / 100 AS daily_revenue,
       round(avg(cents) OVER (ORDER BY trip_date ROWS 6 PRECEDING)) / 100 AS moving_avg_7days,
       round(avg(cents) OVER (ORDER BY trip_date ROWS 29 PRECEDING)) / 100 AS moving_avg_30days
FROM (
    SELECT pickup::DATE AS trip_date, count(*) AS trips, round(sum(paid * 100))::BIGINT AS cents
    FROM trip WHERE timed GROUP BY ALL
)
