WITH sizes (table_name, rows_before, rows_after, linked_trips) AS (
    SELECT dimension, count(DISTINCT member) FILTER (origin = 'trips'), count(DISTINCT member),
           count(*) FILTER (complete)
    FROM dimension_name LEFT JOIN natural_key USING (dimension)
    GROUP BY dimension
    UNION ALL
    SELECT 'fact_table', count(*), count(*) + (SELECT count(*) FROM feed_trip), NULL FROM trips
)
SELECT table_name, rows_before, rows_after - rows_before AS rows_added, rows_after, linked_trips
FROM sizes
