WITH first_homes AS (
    SELECT first(file_id ORDER BY landed_at, file_id) AS file_id
    FROM valid_line JOIN trip_files USING (file_id)
    GROUP BY pickup, dropoff, flag, numbers
)
SELECT file_id, file_name, count(verdict) AS total_lines,
       count(*) FILTER (verdict = 'skipped') AS skipped_lines,
       count(*) FILTER (verdict IN ('field_count', 'bad_value')) AS rejected_lines,
       coalesce(firsts, 0) AS new_trips,
       count(*) FILTER (verdict = 'valid') - new_trips AS repeated_lines
FROM trip_files
LEFT JOIN judged_line USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS firsts FROM first_homes GROUP BY ALL) USING (file_id)
GROUP BY file_id, file_name, firsts
