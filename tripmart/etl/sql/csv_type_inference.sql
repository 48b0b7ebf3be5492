SELECT file_id, column_name,
       CASE WHEN bool_and(is_int) FILTER (text <> '') THEN 'int'
            WHEN bool_and(is_bigint) FILTER (text <> '') THEN 'bigint'
            WHEN bool_and(is_decimal) FILTER (text <> '') THEN 'double'
            WHEN bool_and(is_time) FILTER (text <> '') THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (text <> '') AS filled_values
FROM raw_value
GROUP BY ALL
