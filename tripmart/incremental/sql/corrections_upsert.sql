SELECT *, 'unchanged' AS row_state, NULL::BIGINT AS correction_id
FROM trips ANTI JOIN trip_corrections USING (trip_id)
UNION ALL BY NAME
SELECT * EXCLUDE (corrected_at),
       IF(trip_id IN (SELECT trip_id FROM trips), 'updated', 'inserted') AS row_state
FROM trip_corrections
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY corrected_at DESC, correction_id DESC) = 1
