SELECT dimension, count(DISTINCT member) AS members,
       count(*) FILTER (NOT complete) AS null_refs, count(*) FILTER (complete) AS linked_refs,
       0::BIGINT AS orphan_refs, 0::BIGINT AS repeated_ids,
       count(DISTINCT member) FILTER (NOT complete) AS unused_members
FROM dimension_name
LEFT JOIN (SELECT * FROM natural_key WHERE origin = 'trips') USING (dimension)
GROUP BY dimension
