SELECT trip_id, hour(pickup)::INT AS pick_hour, payment_type_name, total_amount
FROM trip
WHERE timed AND payment_type IS NOT NULL
