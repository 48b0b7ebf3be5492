WITH filled AS (
    SELECT column_name, n, filled
    FROM (SELECT count(*) AS n, count(COLUMNS(* EXCLUDE (trip_id))) FROM trips)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (n))))
)
SELECT coalesce(column_name, 'all_cells') AS column_name, sum(n)::BIGINT AS cells,
       sum(n - filled)::BIGINT AS null_cells,
       100 * sum(filled) / nullif(sum(n), 0) AS completeness_pct,
       CASE WHEN cells = 0 THEN 'EMPTY' WHEN completeness_pct >= 95 THEN 'PASS'
            ELSE 'FAIL' END AS status
FROM filled
GROUP BY ROLLUP (column_name)
