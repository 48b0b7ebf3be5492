WITH ranged AS (
    SELECT trip_distance AS d, min(d) OVER () AS lo, max(d) OVER () AS hi
    FROM trips WHERE d IS NOT NULL
), filled AS (
    SELECT IF(hi = lo, 1, least(10, 1 + floor(10 * (d - lo) / (hi - lo))))::INT AS bin,
           count(*) AS n
    FROM ranged GROUP BY ALL
), bins AS (
    SELECT unnest(range(1, 11))::INT AS bin, lo, hi FROM (SELECT DISTINCT lo, hi FROM ranged)
)
SELECT bin, round(lo + (bin - 1) * (hi - lo) / 10, 6) AS lower_edge,
       round(lo + bin * (hi - lo) / 10, 6) AS upper_edge, coalesce(n, 0) AS trips
FROM bins LEFT JOIN filled USING (bin)
