WITH RECURSIVE cells AS (
    SELECT floor(pickup_latitude * 1000)::INT AS lat_cell,
           floor(pickup_longitude * 1000)::INT AS lon_cell, count(*) AS trips
    FROM trips
    WHERE pickup_latitude BETWEEN 40 AND 41.5 AND pickup_longitude BETWEEN -75 AND -73
    GROUP BY ALL
), dense AS (
    SELECT *, row_number() OVER (ORDER BY lat_cell, lon_cell) AS cell
    FROM cells WHERE trips >= (SELECT 2 * avg(trips) FROM cells)
), touching AS (
    SELECT near.cell, far.cell AS neighbour
    FROM (SELECT *, unnest(range(9)) AS step FROM dense) AS near
    JOIN dense AS far ON far.lat_cell = near.lat_cell + step // 3 - 1
                     AND far.lon_cell = near.lon_cell + step % 3 - 1
), reached AS (
    SELECT cell, cell AS start FROM touching GROUP BY cell HAVING min(neighbour) = cell
    UNION
    SELECT neighbour, start FROM reached JOIN touching USING (cell) WHERE neighbour > start
)
SELECT dense.lat_cell, dense.lon_cell, dense.trips,
       lowest.lat_cell AS region_lat_cell, lowest.lon_cell AS region_lon_cell,
       count(*) OVER (PARTITION BY region) AS region_cells,
       (sum(dense.trips) OVER (PARTITION BY region))::BIGINT AS region_trips
FROM dense
JOIN (SELECT cell, min(start) AS region FROM reached GROUP BY cell) USING (cell)
JOIN dense AS lowest ON lowest.cell = region
