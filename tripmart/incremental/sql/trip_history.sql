SELECT trip_id, count(correction_id) OVER in_order AS version_no, correction_id,
       corrected_at AS valid_from, lead(corrected_at) OVER in_order AS valid_to,
       * EXCLUDE (trip_id, correction_id, corrected_at)
FROM (FROM trips UNION ALL BY NAME SELECT DISTINCT * FROM trip_corrections)
WINDOW in_order AS (PARTITION BY trip_id ORDER BY corrected_at NULLS FIRST, correction_id)
