SELECT pickup::DATE AS pickup_date, count(*) AS trips, round(sum(paid), 2)::DOUBLE AS revenue
FROM (SELECT DISTINCT * EXCLUDE (file_id) FROM valid_line SEMI JOIN trip_files USING (file_id))
GROUP BY ALL
