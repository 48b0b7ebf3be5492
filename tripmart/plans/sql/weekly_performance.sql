WITH weeks AS (
    SELECT pickup::DATE - (isodow(pickup) - 1)::INT AS week_start, count(*) AS trips,
           round(sum(paid * 100))::BIGINT AS cents
    FROM trip WHERE timed GROUP BY ALL
), compared AS (
    SELECT *, lag(trips) OVER w AS prev_week_trips, lag(cents) OVER w AS prev_cents
    FROM weeks WINDOW w AS (ORDER BY week_start)
)
SELECT week_start, trips, cents / 100 AS revenue,
       prev_week_trips, prev_cents / 100 AS prev_week_revenue,
       round(10000 * (trips - prev_week_trips) / prev_week_trips) / 100 AS trips_wow_change_pct,
       round(10000 * (cents - prev_cents) / nullif(prev_cents, 0)) / 100 AS revenue_wow_change_pct
FROM compared
