SELECT * EXCLUDE (record_id, arrived_at), count(*) - 1 AS removed_copies
FROM trip_feed
GROUP BY ALL
