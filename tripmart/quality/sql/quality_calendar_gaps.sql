WITH daily AS (
    SELECT vendorid, pickup::DATE AS day, count(*) AS trips
    FROM trip WHERE pickup IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT day, day - lag(day, 1, day) OVER (ORDER BY day) AS step FROM (SELECT DISTINCT day FROM daily)
), period AS (
    SELECT min(day) AS opens, max(day) AS closes
    FROM (SELECT day, sum((step > 366)::INT) OVER (ORDER BY day) AS number FROM steps)
    GROUP BY number ORDER BY count(*) DESC, number DESC LIMIT 1
), fenced AS (
    SELECT daily.* FROM daily, period WHERE day BETWEEN opens AND closes
    UNION
    SELECT vendorid, unnest([opens - 1, closes + 1]), NULL FROM daily, period
)
SELECT vendorid, 'gap' AS finding, day + 1 AS first_date, lead(day) OVER dates - 1 AS last_date,
       (lead(day) OVER dates - day - 1)::INT AS days, 0::BIGINT AS trips,
       fenced.trips AS trips_before, lead(fenced.trips) OVER dates AS trips_after
FROM fenced
WINDOW dates AS (PARTITION BY vendorid ORDER BY day)
QUALIFY days > 0
UNION ALL
SELECT vendorid, 'stray_date', day, day, 1, trips, NULL, NULL
FROM daily, period WHERE day NOT BETWEEN opens AND closes
