SELECT line_id, file_id, verdict AS reason, bad_column, line_text
FROM judged_line
WHERE verdict IN ('field_count', 'bad_value')
