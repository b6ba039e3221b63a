WITH dated AS (
    SELECT topic, "partition", "offset", {{day_of(timestamp)}} AS day FROM json_messages
), starts AS (
    SELECT g.*, (
        SELECT min("offset") FROM dated AS m
        WHERE m.topic = g.topic AND m."partition" = g."partition" AND m.day >= g.day
    ) AS start_offset
    FROM (
        FROM (SELECT DISTINCT topic, "partition" FROM dated)
        JOIN (SELECT DISTINCT topic, day FROM dated) USING (topic)
    ) AS g
)
SELECT s.*, (
    SELECT count(*) FROM dated AS m
    WHERE m.topic = s.topic AND m."partition" = s."partition" AND m."offset" >= s.start_offset
) AS messages_to_read
FROM starts AS s
