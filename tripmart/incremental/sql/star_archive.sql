WITH homes AS (
    SELECT dimension AS table_name,
           bool_or((complete AND timed_pickup < '2024-01-02') IS NOT TRUE) AS live,
           bool_or((complete AND timed_pickup < '2024-01-02') IS TRUE) AS archived
    FROM natural_key WHERE origin = 'trips' GROUP BY dimension, member
    UNION ALL
    SELECT 'fact_table', NOT (timed AND pickup < '2024-01-02'), timed AND pickup < '2024-01-02'
    FROM trip
)
SELECT table_name, count(live) AS rows_before, count(*) FILTER (live) AS live_rows,
       count(*) FILTER (archived) AS archived_rows, count(*) FILTER (live AND archived) AS shared_rows
FROM (SELECT dimension AS table_name FROM dimension_name UNION ALL SELECT 'fact_table')
LEFT JOIN homes USING (table_name)
GROUP BY ALL
