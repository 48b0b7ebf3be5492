-- For DuckDB: the maximal conversations of a small log, found by comparing every two of them.
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
), logged AS (
    SELECT conv_id, list([role, text] ORDER BY turn NULLS FIRST, role, sha256(text)) AS turns
    FROM turns GROUP BY conv_id
), versions AS (
    SELECT turns, min(conv_id) AS conv_id, count(*) AS copies FROM logged GROUP BY turns
)
SELECT conv_id, len(turns)::INT AS n_turns, copies,
       array_to_string(
           ['<|im_start|>' || turn[1] || chr(10) || turn[2] || '<|im_end|>' || chr(10) FOR turn IN turns], ''
       ) AS text
FROM versions AS shorter
WHERE NOT EXISTS (
    SELECT 1 FROM versions AS longer
    WHERE len(longer.turns) > len(shorter.turns) AND longer.turns[:len(shorter.turns)] = shorter.turns
)
