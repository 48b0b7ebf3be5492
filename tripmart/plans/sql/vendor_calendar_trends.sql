WITH daily AS (
    SELECT vendorid, pickup::DATE AS trip_date, coalesce(sum(paid * 100), 0) AS cents
    FROM trip WHERE timed GROUP BY ALL
), compared AS (
    SELECT day.vendorid, day.trip_date, day.cents,
           sum(past.cents) FILTER (past.trip_date > day.trip_date - 7) AS last_7,
           sum(past.cents) AS last_30,
           nullif(sum(past.cents) FILTER (past.trip_date = day.trip_date - 1), 0) AS day_ago,
           nullif(sum(past.cents) FILTER (past.trip_date = day.trip_date - 7), 0) AS week_ago
    FROM daily AS day
    JOIN daily AS past ON past.vendorid IS NOT DISTINCT FROM day.vendorid
                      AND past.trip_date BETWEEN day.trip_date - 29 AND day.trip_date
    GROUP BY ALL
)
SELECT vendorid, trip_date, round(cents) / 100 AS revenue,
       round(last_7 / 7) / 100 AS avg_7_days, round(last_30 / 30) / 100 AS avg_30_days,
       round(10000 * (cents - day_ago) / day_ago) / 100 AS day_growth_pct,
       round(10000 * (cents - week_ago) / week_ago) / 100 AS week_growth_pct
FROM compared
