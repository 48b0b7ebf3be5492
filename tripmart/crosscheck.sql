WITH
-- Trips and feed records with their code names, and with amounts as exact decimals.
described AS NOT MATERIALIZED (
    SELECT *,
           tpep_pickup_datetime AS pickup,
           tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AS timed,
           (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60e6 AS minutes,
           CASE WHEN payment_type BETWEEN 1 AND 6
                THEN ['Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown',
                      'Voided trip'][payment_type]
                WHEN payment_type IS NOT NULL THEN 'Unknown' END AS payment_type_name,
           CASE WHEN ratecodeid BETWEEN 1 AND 6
                THEN ['Standard rate', 'JFK', 'Newark', 'Nassau or Westchester', 'Negotiated fare',
                      'Group ride'][ratecodeid]
                WHEN ratecodeid IS NOT NULL THEN 'Unknown' END AS rate_code_name,
           total_amount::DECIMAL(28, 8) AS paid,
           fare_amount::DECIMAL(28, 8) AS fare,
           tip_amount::DECIMAL(28, 8) AS tip,
           trip_distance::DECIMAL(28, 8) AS miles
    FROM (
        SELECT *, 'trips' AS origin FROM trips
        UNION ALL BY NAME
        SELECT *, 'feed' AS origin FROM trip_feed
    )
),
trip AS (SELECT * EXCLUDE (record_id, arrived_at) FROM described WHERE origin = 'trips'),
feed_record AS (SELECT * EXCLUDE (trip_id) FROM described WHERE origin = 'feed'),
feed_trip AS (SELECT DISTINCT * EXCLUDE (record_id, arrived_at) FROM feed_record),

-- The fields of a raw line, in order.
layout AS (
    SELECT unnest(names) AS column_name, generate_subscripts(names, 1) AS place
    FROM (SELECT [
        'vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
        'trip_distance', 'pickup_longitude', 'pickup_latitude', 'ratecodeid', 'store_and_fwd_flag',
        'dropoff_longitude', 'dropoff_latitude', 'payment_type', 'fare_amount', 'extra', 'mta_tax',
        'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount'
    ] AS names)
),
split_line AS (
    SELECT *,
           trim(line_text, ' ') = '' OR starts_with(line_text, 'VendorID,') AS skipped,
           regexp_extract_all(',' || line_text, ', *("(?:[^"]|"")*"|[^,]*)', 1) AS fields
    FROM trip_lines
),
raw_value AS (
    SELECT line_id, file_id, place, column_name,
           trim(IF(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), ' ') AS text,
           regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS INT) IS NOT NULL AS is_int,
           regexp_full_match(text, '-?[0-9]+')
               AND try_cast(text AS BIGINT) IS NOT NULL AS is_bigint,
           regexp_full_match(text, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') AS is_decimal,
           strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM text
               AND length(text) = 19 AS is_time,
           CASE WHEN place IN (1, 4, 8, 12) THEN is_int
                WHEN place IN (2, 3) THEN is_time
                ELSE place = 9 OR is_decimal END AS fits
    FROM (
        SELECT line_id, file_id, unnest(fields) AS field, generate_subscripts(fields, 1) AS place
        FROM split_line WHERE NOT skipped AND len(fields) = 19
    )
    JOIN layout USING (place)
),
judged_line AS (
    SELECT line_id, file_id, line_text, texts, bad_column,
           CASE WHEN skipped THEN 'skipped'
                WHEN len(fields) <> 19 THEN 'field_count'
                WHEN bad_column IS NOT NULL THEN 'bad_value'
                ELSE 'valid' END AS verdict
    FROM split_line
    LEFT JOIN (
        SELECT line_id, list(nullif(text, '') ORDER BY place) AS texts,
               arg_min(column_name, place) FILTER (text <> '' AND NOT fits) AS bad_column
        FROM raw_value GROUP BY line_id
    ) USING (line_id)
),
-- A valid line's values: both times, the flag, and its numbers by place.
valid_line AS (
    SELECT file_id, try_cast(texts[2] AS TIMESTAMP) AS pickup,
           try_cast(texts[3] AS TIMESTAMP) AS dropoff, texts[9] AS flag,
           [try_cast(text AS DOUBLE) + 0 FOR text IN texts] AS numbers,
           try_cast(texts[19] AS DECIMAL(28, 8)) AS paid
    FROM judged_line WHERE verdict = 'valid'
),
csv_trip AS (SELECT DISTINCT * EXCLUDE (file_id) FROM valid_line),

dimension_name AS (
    SELECT unnest([
        'datetime_dim', 'passenger_count_dim', 'trip_distance_dim', 'rate_code_dim',
        'pickup_location_dim', 'dropoff_location_dim', 'payment_type_dim'
    ]) AS dimension
),
-- Every trip's and feed trip's natural key in each dimension, as text.
natural_key AS (
    SELECT origin, timed_pickup, dimension, member, list_count(member) = len(member) AS complete
    FROM (
        SELECT origin, IF(timed, pickup, NULL) AS timed_pickup,
               [tpep_pickup_datetime, tpep_dropoff_datetime]::TEXT[] AS datetime_dim,
               [passenger_count]::TEXT[] AS passenger_count_dim,
               [trip_distance + 0]::TEXT[] AS trip_distance_dim,
               [ratecodeid]::TEXT[] AS rate_code_dim,
               [pickup_latitude + 0, pickup_longitude + 0]::TEXT[] AS pickup_location_dim,
               [dropoff_latitude + 0, dropoff_longitude + 0]::TEXT[] AS dropoff_location_dim,
               [payment_type]::TEXT[] AS payment_type_dim
        FROM (FROM trip UNION ALL BY NAME FROM feed_trip)
    )
    UNPIVOT (member FOR dimension IN (COLUMNS('_dim$')))
)
