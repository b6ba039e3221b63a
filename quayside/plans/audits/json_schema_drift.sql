WITH members AS (
    SELECT topic, timestamp, field,
           CASE types[list_position(names, field)]
               WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
               WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number'
           END AS json_type
    FROM (SELECT *, unnest(list_distinct(names)) AS field FROM {{decoded_json(json_messages)}})
)
SELECT topic, field, json_type, count(*) AS messages,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       (field IN ('user', 'event') AND json_type = 'string')
       OR (field IN ('amount', 'ts') AND json_type = 'number') AS expected
FROM members
GROUP BY topic, field, json_type
