SELECT trip_date, cents / 100 AS revenue, day_ago / 100 AS prev_day_revenue,
       round(10000 * (cents - day_ago) / nullif(day_ago, 0)) / 100 AS day_over_day_growth_pct,
       round(10000 * (cents - week_ago) / nullif(week_ago, 0)) / 100 AS week_over_week_growth_pct
FROM (
    SELECT *, lag(cents) OVER days AS day_ago, lag(cents, 7) OVER days AS week_ago
    FROM (SELECT pickup::DATE AS trip_date, sum(paid * 100) AS cents
          FROM trip WHERE timed GROUP BY 1)
    WINDOW days AS (ORDER BY trip_date)
)
ORDER BY trip_date DESC
LIMIT 30
