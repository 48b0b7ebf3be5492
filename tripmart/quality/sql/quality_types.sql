SELECT column_name, count(*) FILTER (text = '') AS empty_values,
       count(*) FILTER (text <> '' AND fits) AS good_values,
       count(*) FILTER (text <> '' AND NOT fits) AS bad_values,
       min(line_id) FILTER (text <> '' AND NOT fits) AS first_bad_line_id
FROM layout LEFT JOIN raw_value USING (column_name)
GROUP BY ALL
